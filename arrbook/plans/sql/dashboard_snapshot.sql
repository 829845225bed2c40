-- Every value of the dashboard's document.
-- uses: kpi_summary, region_watchlist, segment_watchlist, cohort_focus, channel_focus, renewal_focus,
--   risk_queue
-- returns: section string, list_position int, field_name string, text_value string, number_value double
WITH records AS (
    SELECT 'latest_month' AS section, 1 AS list_position, latest_month FROM kpi_summary
    UNION ALL BY NAME
    SELECT 'summary' AS section, 1 AS list_position, * EXCLUDE (latest_month) FROM kpi_summary
),
queue AS (
    SELECT COLUMNS('^(list_position|metric_month|account_.*|region|segment|acquisition_channel|arr_usd)$'),
        COLUMNS('^(.*_pct|support_tickets|.*_score|renewal_due_in_days)$')
    FROM risk_queue
),
documents(section, list_position, record) AS (
    SELECT section, list_position, json_merge_patch('{}', to_json(records)) FROM records
    UNION ALL SELECT 'region_watchlist', list_position, to_json(r) FROM region_watchlist r
    UNION ALL SELECT 'segment_watchlist', list_position, to_json(r) FROM segment_watchlist r
    UNION ALL SELECT 'cohort_retention_focus', list_position, to_json(r) FROM cohort_focus r
    UNION ALL SELECT 'channel_efficiency', list_position, to_json(r) FROM channel_focus r
    UNION ALL SELECT 'renewal_focus', list_position, to_json(r) FROM renewal_focus r
    UNION ALL SELECT 'risk_queue', list_position, to_json(r) FROM queue r
),
leaves AS (
    SELECT *, unnest(json_keys(record)) AS field_name FROM documents
)
SELECT
    *,
    if(json_type(record, field_name) = 'VARCHAR', record ->> field_name, NULL) AS text_value,
    if(json_type(record, field_name) = 'VARCHAR', NULL, record ->> field_name) AS number_value
FROM leaves
WHERE field_name NOT IN ('section', 'list_position')
