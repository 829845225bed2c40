-- The sources of growth per month, region and segment.
-- uses: arr_movements
-- returns: metric_month string, region string, segment string, new_arr_usd double, expansion_arr_usd double,
--   lost_arr_usd double, net_new_arr_usd double, acquisition_share double, masks_churn boolean
WITH totals AS (
    SELECT
        metric_month,
        region,
        segment,
        sum(new_arr_usd) AS new_arr_usd,
        sum(expansion_arr_usd) AS expansion_arr_usd,
        sum(contraction_arr_usd + churn_arr_usd) AS lost_arr_usd
    FROM arr_movements
    GROUP BY ALL
)
SELECT
    *,
    new_arr_usd + expansion_arr_usd - lost_arr_usd AS net_new_arr_usd,
    new_arr_usd / nullif(new_arr_usd + expansion_arr_usd, 0) AS acquisition_share,
    net_new_arr_usd > 0 AND lost_arr_usd > expansion_arr_usd AS masks_churn
FROM totals
