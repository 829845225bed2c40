-- Monthly totals under the region and segment of the time.
-- uses: months_as_of
-- returns: metric_month string, region string, segment string, active_accounts bigint, arr_usd double,
--   renewal_exposure_usd double
SELECT
    metric_month,
    if(is_edited, edit.region, region) AS region,
    if(is_edited, edit.segment, segment) AS segment,
    count(*) FILTER (active_flag = 1) AS active_accounts,
    coalesce(sum(arr_usd), 0) AS arr_usd,
    coalesce(sum(arr_usd) FILTER (renewal_due_in_days <= 90), 0) AS renewal_exposure_usd
FROM months_as_of
GROUP BY ALL
