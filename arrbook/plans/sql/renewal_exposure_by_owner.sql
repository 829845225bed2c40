-- Near renewals per segment and owner.
-- uses: renewal_accounts, months_as_of
-- returns: segment string, owner_id bigint, accounts_due bigint, renewal_exposure_usd double,
--   intervention_accounts bigint, intervention_arr_usd double
SELECT
    r.segment,
    edit.owner_id AS owner_id,
    count(*) AS accounts_due,
    coalesce(sum(r.arr_usd), 0) AS renewal_exposure_usd,
    sum(intervention_flag) AS intervention_accounts,
    coalesce(sum(r.arr_usd * intervention_flag), 0) AS intervention_arr_usd
FROM renewal_accounts r
JOIN months_as_of USING (account_id, metric_month)
WHERE metric_month = (SELECT max(metric_month) FROM renewal_accounts) AND r.renewal_due_in_days <= 90
GROUP BY ALL
