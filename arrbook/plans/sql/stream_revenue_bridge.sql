-- Once the stream has caught up, its bridge is the batch bridge.
-- uses: revenue_bridge
-- returns: metric_month string, new_arr_usd double, expansion_arr_usd double, contraction_arr_usd double,
--   churn_arr_usd double, ending_arr_usd double
SELECT * FROM revenue_bridge
