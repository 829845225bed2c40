-- The receipt for every delivered line.
-- uses: checked_lines
-- returns: line_id bigint, source_table string, status string, first_field string, usd_value double
SELECT
    *,
    if(status = 'loaded', fields[1], NULL) AS first_field,
    if(status = 'loaded', fields[amount_place], NULL) AS usd_value
FROM checked_lines
