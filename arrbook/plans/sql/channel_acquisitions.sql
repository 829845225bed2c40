-- Signups, their mean initial ARR and their activation per campaign.
-- uses: signups
-- returns: cohort_month string, region string, acquisition_channel string, new_accounts bigint,
--   avg_first_year_arr_usd double
SELECT
    cohort_month,
    region,
    acquisition_channel,
    count(*) AS new_accounts,
    count(*) FILTER (is_activated) AS activated_accounts,
    round(((sum(initial_arr_usd) * 1000)::BIGINT // count(initial_arr_usd)) * 0.001, 2)
        AS avg_first_year_arr_usd
FROM signups
GROUP BY ALL
