-- The latest regions by exposure, null as the smallest value.
-- uses: region_scorecard
-- returns: list_position int, metric_month string, region string, arr_usd double, avg_utilization_pct double,
--   renewal_exposure_usd double
SELECT
    *,
    row_number() OVER (
        ORDER BY renewal_exposure_usd DESC, avg_utilization_pct NULLS FIRST, region NULLS FIRST
    ) AS list_position
FROM region_scorecard
WHERE metric_month >= ALL (SELECT metric_month FROM region_scorecard)
