-- Reported against derived seats and tickets, in the months that each extract covers.
-- uses: monthly_usage_extract, monthly_support_extract
-- returns: metric_month string, account_id string, measure_name string, reported_value bigint,
--   derived_value bigint, difference bigint, status string
WITH derived AS (
    SELECT metric_month, account_id, 'active_seats' AS measure_name, active_seats AS amount FROM monthly_usage_extract
    UNION ALL
    SELECT metric_month, account_id, 'support_tickets', support_tickets FROM monthly_support_extract
),
reported AS (
    SELECT metric_month, account_id, 'active_seats' AS measure_name, active_seats AS amount FROM raw_monthly_metrics
    UNION
    SELECT metric_month, account_id, 'support_tickets', support_tickets FROM raw_monthly_metrics
)
SELECT
    metric_month,
    account_id,
    measure_name,
    audited.amount AS reported_value,
    coalesce(derived.amount, 0) AS derived_value,
    reported_value - derived_value AS difference,
    CASE
        WHEN audited.account_id IS NULL THEN 'no_metrics_row'
        WHEN reported_value IS NULL THEN 'not_reported'
        WHEN difference > 0 THEN 'over_reported'
        WHEN difference < 0 THEN 'under_reported'
        ELSE 'agrees'
    END AS status
FROM (SELECT * FROM reported SEMI JOIN derived USING (metric_month, measure_name)) AS audited
FULL JOIN derived USING (metric_month, account_id, measure_name)
