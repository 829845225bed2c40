-- Each campaign's spend beside its signups.
-- uses: marketing_rollup, channel_acquisitions
-- returns: cohort_month string, region string, acquisition_channel string, spend_usd double,
--   leads_generated bigint, sql_generated bigint, new_accounts bigint, activated_accounts bigint,
--   avg_first_year_arr_usd double, cac_proxy_usd double, ninety_day_activation_pct double
SELECT
    marketing_rollup.*,
    coalesce(COLUMNS('^.*_accounts$|^avg_.*'), 0) AS '\0',
    round(((spend_usd * 1000)::BIGINT // won.new_accounts) * 0.001, 2) AS cac_proxy_usd,
    round((won.activated_accounts * 100000 // won.new_accounts) * 0.00001, 4) AS ninety_day_activation_pct
FROM marketing_rollup
LEFT JOIN channel_acquisitions won USING (cohort_month, region, acquisition_channel)
