-- Every delivered line with its unquoted fields and its status.
WITH layouts(source_table, kinds, required, amount_place) AS (
    VALUES
        ('raw_accounts', ['text', 'text', 'text', 'text', 'text', 'day', 'usd'], 1, 7),
        (
            'raw_monthly_metrics',
            ['month', 'text', 'usd', 'int', 'long', 'long', 'share', 'long', 'rating', 'int'], 2, 3
        ),
        ('raw_invoices', ['text', 'text', 'day', 'usd', 'share', 'int'], 1, 4),
        ('raw_marketing_spend', ['month', 'text', 'text', 'usd', 'long', 'long'], 1, 4)
),
split AS (
    SELECT
        *,
        '("(?:[^"]|"")*"|[^",\r\n]*),' AS field_pattern,
        regexp_full_match(line_text || ',', '(?:' || field_pattern || ')+') AS is_record,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', field_pattern, 1)
        ] AS fields
    FROM raw_extract_lines
    JOIN layouts USING (source_table)
    WHERE line_no <> 1
),
misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM split)
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'text' THEN true
        WHEN 'usd' THEN regexp_full_match(field, '-?0*\d{1,16}(\.\d{1,2})?')
        WHEN 'share' THEN regexp_full_match(field, '-?0*\d{1,5}(\.\d{1,4})?')
        WHEN 'rating' THEN regexp_full_match(field, '-?0*\d{1,3}(\.\d{1,2})?')
        WHEN 'int' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL
        WHEN 'long' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'day' THEN length(field) = 10 AND try_cast(field AS DATE)::TEXT IS NOT DISTINCT FROM field
        WHEN 'month' THEN regexp_full_match(field, '\d{4}-(0[1-9]|1[0-2])') AND field >= '0001'
    END
)
SELECT
    *,
    CASE
        WHEN is_record IS NOT TRUE OR len(fields) <> len(kinds) THEN 'malformed'
        WHEN list_count(fields[:required]) < required THEN 'missing_key'
        WHEN line_id IN (SELECT line_id FROM misfits) THEN 'bad_value'
        ELSE 'loaded'
    END AS status
FROM split
