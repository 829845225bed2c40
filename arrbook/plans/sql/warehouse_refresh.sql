-- The row count and control total of every stored table.
-- uses: mart_rows
-- returns: table_name string, row_count bigint, control_total double
WITH stored(table_name, control) AS (
    SELECT mart_name, control FROM mart_rows
    UNION ALL SELECT 'raw_accounts', initial_arr_usd FROM raw_accounts
    UNION ALL SELECT 'raw_monthly_metrics', arr_usd FROM raw_monthly_metrics
    UNION ALL SELECT 'raw_invoices', amount_usd FROM raw_invoices
    UNION ALL SELECT 'raw_marketing_spend', spend_usd FROM raw_marketing_spend
),
expected(table_name) AS (
    SELECT unnest([
        'raw_accounts', 'raw_monthly_metrics', 'raw_invoices', 'raw_marketing_spend', 'cohort_retention',
        'revenue_bridge', 'region_scorecard', 'segment_performance', 'channel_efficiency', 'renewal_windows',
        'at_risk_accounts'
    ])
)
SELECT table_name, count(stored.table_name) AS row_count, coalesce(sum(control), 0) AS control_total
FROM expected
LEFT JOIN stored USING (table_name)
GROUP BY ALL
