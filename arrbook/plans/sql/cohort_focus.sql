-- The five weakest cohorts at the longest of three offsets that has rows.
-- uses: cohort_retention
-- returns: list_position int, cohort_month string, metric_month string, months_since_signup int,
--   cohort_size bigint, retained_accounts bigint, retention_pct double
SELECT *, row_number() OVER (ORDER BY retention_pct, cohort_month) AS list_position
FROM cohort_retention
WHERE months_since_signup = (
    SELECT max(months_since_signup) FROM cohort_retention WHERE months_since_signup IN (6, 9, 12)
)
QUALIFY list_position <= 5
