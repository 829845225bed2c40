-- A profile of every source column, with empty text as null.
-- returns: table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint,
--   value_total double
WITH records(table_name, record) AS (
    SELECT 'raw_accounts', to_json(r) FROM raw_accounts r
    UNION ALL SELECT 'raw_monthly_metrics', to_json(r) FROM raw_monthly_metrics r
    UNION ALL SELECT 'raw_invoices', to_json(r) FROM raw_invoices r
    UNION ALL SELECT 'raw_marketing_spend', to_json(r) FROM raw_marketing_spend r
),
declared AS (
    SELECT 'raw_accounts' AS table_name, column_name, column_type FROM (DESCRIBE raw_accounts)
    UNION ALL SELECT 'raw_monthly_metrics', column_name, column_type FROM (DESCRIBE raw_monthly_metrics)
    UNION ALL SELECT 'raw_invoices', column_name, column_type FROM (DESCRIBE raw_invoices)
    UNION ALL SELECT 'raw_marketing_spend', column_name, column_type FROM (DESCRIBE raw_marketing_spend)
),
cells AS (
    SELECT declared.*, record IS NOT NULL AS is_row, nullif(record ->> column_name, '') AS cell
    FROM declared
    LEFT JOIN records USING (table_name)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_row) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(sum(
        CASE column_type
            WHEN 'VARCHAR' THEN length(cell)
            WHEN 'DATE' THEN cell::DATE - DATE '1970-01-01'
            ELSE cell::DECIMAL(28, 4)
        END
    ), 0) AS value_total
FROM cells
GROUP BY table_name, column_name
