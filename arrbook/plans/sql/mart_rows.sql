-- The key and control value of every row of the seven marts.
-- uses: cohort_retention, revenue_bridge, region_scorecard, segment_performance, channel_efficiency,
--   renewal_windows, at_risk_accounts
SELECT 'at_risk_accounts' AS mart_name, [account_id] AS parts, arr_usd AS control, risk_score
FROM at_risk_accounts
UNION ALL
SELECT 'cohort_retention', [cohort_month, metric_month], retained_accounts, NULL FROM cohort_retention
UNION ALL SELECT 'revenue_bridge', [metric_month], ending_arr_usd, NULL FROM revenue_bridge
UNION ALL SELECT 'region_scorecard', [metric_month, region], arr_usd, NULL FROM region_scorecard
UNION ALL SELECT 'segment_performance', [metric_month, segment], arr_usd, NULL FROM segment_performance
UNION ALL
SELECT 'channel_efficiency', [cohort_month, region, acquisition_channel], spend_usd, NULL
FROM channel_efficiency
UNION ALL
SELECT 'renewal_windows', [metric_month, region, segment, renewal_window], arr_due_usd, NULL
FROM renewal_windows
