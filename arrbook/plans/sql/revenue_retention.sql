-- The share of each month's opening ARR that was kept.
-- uses: revenue_bridge
-- returns: metric_month string, opening_arr_usd double, gross_revenue_retention_pct double,
--   net_revenue_retention_pct double
WITH opened AS (
    SELECT *, lag(ending_arr_usd) OVER (ORDER BY metric_month) AS opening_arr_usd FROM revenue_bridge
),
in_cents AS (
    SELECT
        *,
        nullif((opening_arr_usd * 100)::HUGEINT, 0) AS opening,
        ((opening_arr_usd - contraction_arr_usd - churn_arr_usd) * 100)::HUGEINT AS kept,
        (expansion_arr_usd * 100)::HUGEINT AS grown
    FROM opened
)
SELECT
    *,
    round((kept * 100000 // opening)::BIGINT * 0.00001, 4) AS gross_revenue_retention_pct,
    round(((kept + grown) * 100000 // opening)::BIGINT * 0.00001, 4) AS net_revenue_retention_pct
FROM in_cents
