-- Reporting accounts per signup month.
-- uses: signups
-- returns: cohort_month string, cohort_size bigint
SELECT cohort_month, count(*) AS cohort_size
FROM signups
WHERE cohort_month IS NOT NULL AND account_id IN (SELECT account_id FROM raw_monthly_metrics)
GROUP BY ALL
