-- Cohorts by retention at month six.
-- uses: cohort_retention
-- returns: list_position int, cohort_month string, retention_pct double
SELECT *, row_number() OVER (ORDER BY retention_pct DESC, cohort_month) AS list_position
FROM cohort_retention
WHERE months_since_signup = 6
