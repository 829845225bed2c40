-- The monthly scorecard per segment.
-- uses: scorecards
-- returns: metric_month string, segment string, active_accounts bigint, arr_usd double,
--   avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, renewal_exposure_usd double, net_revenue_retention_proxy double
SELECT * EXCLUDE (dimension, member, arr_ratio), member AS segment, arr_ratio AS net_revenue_retention_proxy
FROM scorecards
WHERE dimension = 'segment'
