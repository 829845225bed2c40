-- Monthly totals of the movements and of ARR.
-- uses: arr_movements
-- returns: metric_month string, new_arr_usd double, expansion_arr_usd double, contraction_arr_usd double,
--   churn_arr_usd double, ending_arr_usd double
SELECT
    metric_month,
    sum(COLUMNS('^(new|expansion|contraction|churn)_arr_usd$')) AS '\0',
    sum(arr_usd) AS ending_arr_usd
FROM arr_movements
GROUP BY metric_month
