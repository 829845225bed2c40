-- The six most exposed segments, nulls last.
-- uses: segment_performance, region_scorecard
-- returns: list_position int, metric_month string, segment string, active_accounts bigint, arr_usd double,
--   avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, renewal_exposure_usd double, net_revenue_retention_proxy double
SELECT
    *,
    row_number() OVER (ORDER BY renewal_exposure_usd DESC, avg_utilization_pct, segment) AS list_position
FROM segment_performance
WHERE metric_month >= ALL (SELECT metric_month FROM region_scorecard)
QUALIFY list_position <= 6
