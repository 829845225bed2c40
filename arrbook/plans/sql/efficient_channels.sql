-- Campaigns with signups, best activation and lowest cost first.
-- uses: channel_efficiency
-- returns: list_position int, cohort_month string, region string, acquisition_channel string,
--   spend_usd double, new_accounts bigint, activated_accounts bigint, cac_proxy_usd double,
--   ninety_day_activation_pct double
SELECT
    *,
    row_number() OVER (
        ORDER BY ninety_day_activation_pct DESC, cac_proxy_usd NULLS FIRST,
            cohort_month, region, acquisition_channel
    ) AS list_position
FROM channel_efficiency
WHERE new_accounts >= 1
