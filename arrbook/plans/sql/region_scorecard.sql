-- The monthly scorecard per region.
-- uses: scorecards
-- returns: metric_month string, region string, active_accounts bigint, arr_usd double,
--   avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, renewal_exposure_usd double, arr_retention_ratio double
SELECT * EXCLUDE (dimension, member, arr_ratio), member AS region, arr_ratio AS arr_retention_ratio
FROM scorecards
WHERE dimension = 'region'
