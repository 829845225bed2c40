-- Every figure of the bridge before and after the changes.
-- uses: merged_metrics, revenue_bridge
-- returns: metric_month string, measure_name string, published_usd double, restated_usd double,
--   difference_usd double
WITH raw_monthly_metrics AS (SELECT * FROM merged_metrics),
versions AS (
    SELECT 'published' AS label, * FROM revenue_bridge
    UNION ALL
    SELECT 'restated', * FROM {{revenue_bridge}}
)
SELECT
    metric_month,
    measure_name,
    max(amount) FILTER (label = 'published') AS published_usd,
    max(amount) FILTER (label = 'restated') AS restated_usd,
    coalesce(restated_usd, 0) - coalesce(published_usd, 0) AS difference_usd
FROM versions UNPIVOT INCLUDE NULLS (amount FOR measure_name IN (COLUMNS('_arr_usd$')))
GROUP BY metric_month, measure_name
