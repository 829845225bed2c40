-- Spend and leads per campaign.
-- returns: cohort_month string, region string, acquisition_channel string, spend_usd double,
--   leads_generated bigint, sql_generated bigint
SELECT
    spend_month AS cohort_month,
    region,
    channel AS acquisition_channel,
    sum(COLUMNS('^spend_usd$|^.*_generated$')) AS '\0'
FROM raw_marketing_spend
GROUP BY ALL
