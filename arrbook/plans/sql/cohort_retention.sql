-- The active share of each cohort in each month.
-- uses: account_months, cohort_sizes
-- returns: cohort_month string, metric_month string, months_since_signup int, cohort_size bigint,
--   retained_accounts bigint, retention_pct double
SELECT
    cohort_month,
    metric_month,
    months_since_signup,
    cohort_size,
    count(*) FILTER (active_flag = 1) AS retained_accounts,
    round((retained_accounts * 100000 // cohort_size) * 0.00001, 4) AS retention_pct
FROM account_months
JOIN cohort_sizes ON cohort_month = strftime(signup_date, '%Y-%m')
GROUP BY cohort_month, metric_month, months_since_signup, cohort_size
