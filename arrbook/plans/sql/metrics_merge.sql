-- The metrics with every change applied.
-- returns: metric_month string, account_id string, arr_usd double, active_flag int, seats_purchased bigint,
--   active_seats bigint, feature_adoption_pct double, support_tickets bigint, csat_score double,
--   renewal_due_in_days int, last_change_id bigint
WITH candidates AS (
    SELECT *, false AS is_deleted FROM raw_monthly_metrics
    UNION ALL BY NAME
    SELECT * FROM raw_metric_changes
)
SELECT *, change_id AS last_change_id
FROM candidates
QUALIFY row_number() OVER (PARTITION BY account_id, metric_month ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
