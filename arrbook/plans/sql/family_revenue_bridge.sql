-- The bridge with families standing in for accounts.
-- uses: family_months
-- returns: metric_month string, new_arr_usd double, expansion_arr_usd double, contraction_arr_usd double,
--   churn_arr_usd double, ending_arr_usd double, paying_families bigint
WITH raw_accounts AS (SELECT DISTINCT account_id, NULL::DATE AS signup_date FROM family_months),
raw_monthly_metrics AS (SELECT *, 0 AS seats_purchased, 0 AS active_seats FROM family_months),
paying AS (
    SELECT metric_month, count(*) FILTER (arr_usd > 0) AS paying_families FROM family_months GROUP BY ALL
)
SELECT * FROM {{revenue_bridge}} JOIN paying USING (metric_month)
