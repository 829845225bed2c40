-- Monthly totals for every subset of three dimensions.
-- uses: arr_movements
-- returns: metric_month string, rollup_level int, region string, segment string, acquisition_channel string,
--   active_accounts bigint, arr_usd double, new_arr_usd double, expansion_arr_usd double,
--   contraction_arr_usd double, churn_arr_usd double, renewal_exposure_usd double
SELECT
    metric_month,
    grouping(region, segment, acquisition_channel) AS rollup_level,
    region,
    segment,
    acquisition_channel,
    count(*) FILTER (active_flag = 1) AS active_accounts,
    coalesce(sum(COLUMNS('^(new_|expansion_|contraction_|churn_)?arr_usd$')), 0) AS '\0',
    coalesce(sum(arr_usd) FILTER (renewal_due_in_days <= 90), 0) AS renewal_exposure_usd
FROM arr_movements
GROUP BY metric_month, CUBE (region, segment, acquisition_channel)
