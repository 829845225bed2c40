-- Every account with its cohort and whether it was activated.
-- uses: account_months
SELECT
    *,
    strftime(signup_date, '%Y-%m') AS cohort_month,
    account_id IN (
        SELECT account_id FROM account_months
        WHERE months_since_signup <= 2 AND active_flag = 1 AND utilization_pct >= 0.55
    ) AS is_activated
FROM raw_accounts
