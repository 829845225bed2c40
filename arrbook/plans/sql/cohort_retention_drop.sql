-- Where each cohort first weakens and where it falls most.
-- uses: cohort_retention
-- returns: cohort_month string, cohort_size bigint, first_weak_offset int, steepest_drop_offset int,
--   steepest_drop_accounts bigint
WITH falls AS (
    SELECT
        *,
        lag(retained_accounts) OVER (PARTITION BY cohort_month ORDER BY metric_month) - retained_accounts
            AS fall
    FROM cohort_retention
    WHERE months_since_signup >= 0
)
SELECT
    cohort_month,
    cohort_size,
    min(months_since_signup) FILTER (retention_pct < 0.9) AS first_weak_offset,
    first(months_since_signup ORDER BY fall DESC, metric_month) FILTER (fall > 0) AS steepest_drop_offset,
    max(fall) FILTER (fall > 0) AS steepest_drop_accounts
FROM falls
GROUP BY ALL
