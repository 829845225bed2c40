-- The six most exposed regions, nulls last.
-- uses: region_scorecard
-- returns: list_position int, metric_month string, region string, active_accounts bigint, arr_usd double,
--   avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, renewal_exposure_usd double, arr_retention_ratio double
SELECT *, row_number() OVER (ORDER BY renewal_exposure_usd DESC, avg_utilization_pct, region) AS list_position
FROM region_scorecard
WHERE metric_month >= ALL (SELECT metric_month FROM region_scorecard)
QUALIFY list_position <= 6
