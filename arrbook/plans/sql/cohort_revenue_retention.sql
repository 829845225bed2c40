-- Each cohort's ARR against its initial ARR.
-- uses: account_months
-- returns: cohort_month string, segment string, months_since_signup int, cohort_arr_usd double,
--   arr_usd double, revenue_retention_pct double
WITH counted AS (
    SELECT *, strftime(signup_date, '%Y-%m') AS cohort_month
    FROM account_months
    WHERE signup_date IS NOT NULL AND initial_arr_usd > 0
),
bases AS (
    SELECT cohort_month, segment, sum(initial_arr_usd) AS cohort_arr_usd
    FROM (SELECT DISTINCT account_id, cohort_month, segment, initial_arr_usd FROM counted)
    GROUP BY ALL
),
curves AS (
    SELECT cohort_month, segment, months_since_signup, coalesce(sum(arr_usd), 0) AS arr_usd
    FROM counted
    GROUP BY ALL
)
SELECT curves.*, cohort_arr_usd, arr_usd / cohort_arr_usd AS revenue_retention_pct
FROM curves
JOIN bases ON bases.cohort_month = curves.cohort_month AND bases.segment IS NOT DISTINCT FROM curves.segment
