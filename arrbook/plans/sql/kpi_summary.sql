-- The headline figures of the latest month.
-- uses: arr_movements
-- returns: latest_month string, regions_tracked bigint, segments_tracked bigint, active_accounts bigint,
--   current_arr_usd double, renewal_exposure_usd double, latest_new_arr_usd double,
--   latest_churn_arr_usd double
SELECT
    metric_month AS latest_month,
    (SELECT count(DISTINCT region) FROM account_months) AS regions_tracked,
    (SELECT count(DISTINCT segment) FROM account_months) AS segments_tracked,
    count(*) FILTER (active_flag = 1) AS active_accounts,
    coalesce(sum(arr_usd), 0) AS current_arr_usd,
    coalesce(sum(arr_usd) FILTER (renewal_due_in_days <= 90), 0) AS renewal_exposure_usd,
    sum(new_arr_usd) AS latest_new_arr_usd,
    sum(churn_arr_usd) AS latest_churn_arr_usd
FROM arr_movements
WHERE month_start = latest_start
GROUP BY metric_month
