-- What became of the ARR that was due within 30 days.
-- uses: renewal_accounts
-- returns: metric_month string, segment string, intervention_flag int, accounts_due bigint,
--   arr_due_usd double, renewed_accounts bigint, renewed_arr_usd double, arr_renewal_pct double
SELECT
    due.metric_month,
    due.segment,
    due.intervention_flag,
    count(*) AS accounts_due,
    sum(due.arr_usd) AS arr_due_usd,
    count(kept.account_id) AS renewed_accounts,
    coalesce(sum(kept.arr_usd), 0) AS renewed_arr_usd,
    renewed_arr_usd / arr_due_usd AS arr_renewal_pct
FROM renewal_accounts due
LEFT JOIN account_months kept
    ON kept.account_id = due.account_id
    AND kept.month_start = due.month_start + INTERVAL 1 MONTH
    AND kept.arr_usd > 0
WHERE due.arr_usd > 0 AND due.renewal_due_in_days BETWEEN 0 AND 30 AND due.month_start < due.latest_start
GROUP BY due.metric_month, due.segment, due.intervention_flag
