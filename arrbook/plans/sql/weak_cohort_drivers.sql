-- Year-old cohorts and their first year.
-- uses: cohort_retention, signups, distinct_invoices
-- returns: cohort_month string, cohort_size bigint, retention_pct double, is_weakest boolean,
--   activation_pct double, avg_initial_arr_usd double, avg_discount_pct double,
--   avg_feature_adoption_pct double
WITH members AS (
    SELECT * FROM signups WHERE account_id IN (SELECT account_id FROM raw_monthly_metrics)
),
onboarding AS (
    SELECT cohort_month, avg(is_activated::INT) AS activation_pct, avg(initial_arr_usd) AS avg_initial_arr_usd
    FROM members
    GROUP BY ALL
),
pricing AS (
    SELECT cohort_month, avg(discount_pct) AS avg_discount_pct
    FROM members
    JOIN distinct_invoices USING (account_id)
    WHERE date_diff('month', signup_date, invoice_date) BETWEEN 0 AND 11
    GROUP BY ALL
),
adoption AS (
    SELECT
        strftime(signup_date, '%Y-%m') AS cohort_month,
        avg(feature_adoption_pct) AS avg_feature_adoption_pct
    FROM account_months
    WHERE active_flag = 1 AND months_since_signup BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY retention_pct, cohort_month) <= 5 AS is_weakest
FROM cohort_retention
LEFT JOIN onboarding USING (cohort_month)
LEFT JOIN pricing USING (cohort_month)
LEFT JOIN adoption USING (cohort_month)
WHERE months_since_signup = 12
