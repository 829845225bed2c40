-- Accounts at their first anniversary.
-- uses: account_months, renewal_accounts
-- returns: acquisition_channel string, segment string, mature_accounts bigint, retained_accounts bigint,
--   healthy_accounts bigint, initial_arr_usd double, anniversary_arr_usd double, healthy_pct double
SELECT
    a.acquisition_channel,
    a.segment,
    count(*) AS mature_accounts,
    count(r.account_id) AS retained_accounts,
    count(*) FILTER (r.intervention_flag = 0) AS healthy_accounts,
    coalesce(sum(a.initial_arr_usd), 0) AS initial_arr_usd,
    coalesce(sum(m.arr_usd), 0) AS anniversary_arr_usd,
    healthy_accounts / mature_accounts AS healthy_pct
FROM raw_accounts a
LEFT JOIN account_months m ON m.account_id = a.account_id AND m.months_since_signup = 12
LEFT JOIN renewal_accounts r ON r.account_id = a.account_id AND r.months_since_signup = 12
WHERE strftime(a.signup_date + INTERVAL 12 MONTH, '%Y-%m')
    BETWEEN (SELECT min(metric_month) FROM account_months) AND (SELECT max(metric_month) FROM account_months)
GROUP BY a.acquisition_channel, a.segment
