-- The outcome of the four checks.
-- uses: cohort_retention, revenue_bridge, segment_performance, renewal_windows
-- returns: check_name string, rows_checked bigint, violations bigint, passed boolean
WITH outcomes(check_name, rows_checked, violations) AS (
    SELECT 'retention_bounds', count(*), count(*) FILTER (retention_pct > 1) FROM cohort_retention
    UNION ALL
    SELECT
        'negative_movements',
        count(*),
        count(*) FILTER (least(new_arr_usd, expansion_arr_usd, contraction_arr_usd, churn_arr_usd) < 0)
    FROM revenue_bridge
    UNION ALL
    SELECT 'segment_coverage', count(*), count(*) FILTER (active_accounts = 0)
    FROM segment_performance
    WHERE metric_month >= ALL (SELECT metric_month FROM segment_performance)
    UNION ALL
    SELECT 'intervention_counts', count(*), count(*) FILTER (intervention_accounts > accounts_due)
    FROM renewal_windows
)
SELECT *, violations = 0 AS passed FROM outcomes
