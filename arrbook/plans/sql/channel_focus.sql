-- The eight latest and best campaigns.
-- uses: meaningful_campaigns
-- returns: list_position int, cohort_month string, region string, acquisition_channel string,
--   spend_usd double, leads_generated bigint, sql_generated bigint, new_accounts bigint,
--   activated_accounts bigint, avg_first_year_arr_usd double, cac_proxy_usd double,
--   ninety_day_activation_pct double
SELECT
    *,
    row_number() OVER (
        ORDER BY cohort_month DESC, ninety_day_activation_pct DESC, new_accounts DESC, cac_proxy_usd,
            region, acquisition_channel
    ) AS list_position
FROM meaningful_campaigns
QUALIFY list_position <= 8
