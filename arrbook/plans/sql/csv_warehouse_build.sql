-- The bridge of the last loaded line per key.
-- uses: checked_lines
-- returns: metric_month string, new_arr_usd double, expansion_arr_usd double, contraction_arr_usd double,
--   churn_arr_usd double, ending_arr_usd double
WITH raw_accounts AS (
    SELECT DISTINCT fields[1] AS account_id, NULL::DATE AS signup_date
    FROM checked_lines
    WHERE source_table = 'raw_accounts' AND status = 'loaded'
),
raw_monthly_metrics AS (
    SELECT
        fields[1] AS metric_month,
        fields[2] AS account_id,
        last(fields[3] ORDER BY line_id)::DECIMAL(18, 2) AS arr_usd,
        0 AS seats_purchased,
        0 AS active_seats
    FROM checked_lines
    WHERE source_table = 'raw_monthly_metrics' AND status = 'loaded'
    GROUP BY ALL
)
SELECT * FROM {{revenue_bridge}}
