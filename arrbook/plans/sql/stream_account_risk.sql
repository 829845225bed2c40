-- The score of each account whose last merged row is active.
-- uses: merged_metrics
-- returns: account_id string, metric_month string, arr_usd double, renewal_due_in_days int, risk_score double
WITH raw_monthly_metrics AS (SELECT * FROM merged_metrics)
SELECT *
FROM {{risk_score_history}}
WHERE (account_id, metric_month)
    IN (SELECT (account_id, max(metric_month)) FROM merged_metrics GROUP BY account_id)
