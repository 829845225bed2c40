-- The lines of the executive page.
-- uses: kpi_summary, region_watchlist, segment_watchlist, risk_queue
-- returns: section string, list_position int, label string, region string, active_accounts bigint,
--   arr_usd double, avg_utilization_pct double, renewal_exposure_usd double,
--   net_revenue_retention_proxy double, risk_score double, renewal_due_in_days int
SELECT 'kpi' AS section, 1 AS list_position, active_accounts, current_arr_usd AS arr_usd, renewal_exposure_usd
FROM kpi_summary
UNION ALL BY NAME
SELECT 'region' AS section, region AS label, * EXCLUDE (region, active_accounts) FROM region_watchlist
UNION ALL BY NAME
SELECT 'segment' AS section, segment AS label, * EXCLUDE (active_accounts) FROM segment_watchlist
UNION ALL BY NAME
SELECT 'risk' AS section, account_name AS label, * FROM risk_queue WHERE list_position <= 8
