-- The latest segments by exposure, null as the smallest value.
-- uses: segment_performance
-- returns: list_position int, metric_month string, segment string, arr_usd double,
--   renewal_exposure_usd double, avg_utilization_pct double, net_revenue_retention_proxy double
SELECT
    *,
    row_number() OVER (
        ORDER BY renewal_exposure_usd DESC, avg_utilization_pct NULLS FIRST, segment NULLS FIRST
    ) AS list_position
FROM segment_performance
WHERE metric_month >= ALL (SELECT metric_month FROM segment_performance)
