-- Each check and question, with the size of its mart and of its result.
-- uses: mart_quality_checks, business_question_pack, cohort_retention, revenue_bridge, region_scorecard,
--   segment_performance, channel_efficiency, renewal_windows, at_risk_accounts
-- returns: item_kind string, item_name string, mart_name string, mart_rows bigint, latest_month string,
--   result_rows bigint, first_row_key string
WITH items(item_kind, item_name, mart_name) AS (
    VALUES
        ('check', 'retention_bounds', 'cohort_retention'),
        ('check', 'negative_movements', 'revenue_bridge'),
        ('check', 'segment_coverage', 'segment_performance'),
        ('check', 'intervention_counts', 'renewal_windows'),
        ('question', 'best_cohorts', 'cohort_retention'),
        ('question', 'region_exposure', 'region_scorecard'),
        ('question', 'efficient_channels', 'channel_efficiency'),
        ('question', 'accounts_to_review', 'at_risk_accounts'),
        ('question', 'segment_exposure', 'segment_performance'),
        ('question', 'renewal_interventions', 'renewal_windows')
),
marts(mart_name, mart_rows, latest_month) AS (
    SELECT 'cohort_retention', count(*), max(metric_month) FROM cohort_retention
    UNION ALL SELECT 'revenue_bridge', count(*), max(metric_month) FROM revenue_bridge
    UNION ALL SELECT 'region_scorecard', count(*), max(metric_month) FROM region_scorecard
    UNION ALL SELECT 'segment_performance', count(*), max(metric_month) FROM segment_performance
    UNION ALL SELECT 'channel_efficiency', count(*), max(cohort_month) FROM channel_efficiency
    UNION ALL SELECT 'renewal_windows', count(*), max(metric_month) FROM renewal_windows
    UNION ALL SELECT 'at_risk_accounts', count(*), max(metric_month) FROM at_risk_accounts
)
SELECT
    *,
    coalesce(violations, (SELECT count(*) FROM business_question_pack WHERE question_name = item_name)) AS result_rows,
    (SELECT row_key FROM business_question_pack WHERE question_name = item_name AND list_position = 1) AS first_row_key
FROM items
JOIN marts USING (mart_name)
LEFT JOIN mart_quality_checks ON check_name = item_name
