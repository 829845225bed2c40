-- Each month's totals by mart.
-- uses: revenue_bridge, region_scorecard, segment_performance, renewal_windows
-- returns: metric_month string, ending_arr_usd double, region_arr_usd double, segment_arr_usd double,
--   active_accounts bigint, accounts_due bigint, totals_agree boolean, unexplained_arr_usd double
WITH totals AS (
    SELECT
        metric_month,
        coalesce(ending_arr_usd, 0) AS ending_arr_usd,
        new_arr_usd + expansion_arr_usd - contraction_arr_usd - churn_arr_usd AS net_movement,
        (SELECT coalesce(sum(arr_usd), 0) FROM region_scorecard WHERE metric_month = bridge.metric_month)
            AS region_arr_usd,
        (SELECT coalesce(sum(arr_usd), 0) FROM segment_performance WHERE metric_month = bridge.metric_month)
            AS segment_arr_usd,
        (SELECT sum(active_accounts) FROM region_scorecard WHERE metric_month = bridge.metric_month)
            AS active_accounts,
        (SELECT coalesce(sum(accounts_due), 0) FROM renewal_windows WHERE metric_month = bridge.metric_month)
            AS accounts_due
    FROM revenue_bridge bridge
)
SELECT
    *,
    ending_arr_usd = region_arr_usd AND ending_arr_usd = segment_arr_usd AND active_accounts = accounts_due
        AS totals_agree,
    ending_arr_usd - lag(ending_arr_usd, 1, 0) OVER (ORDER BY metric_month) - net_movement
        AS unexplained_arr_usd
FROM totals
