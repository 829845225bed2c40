-- Seats and key features used per account and month.
-- uses: distinct_events
-- returns: metric_month string, account_id string, event_count bigint, active_seats bigint,
--   key_features_used bigint, feature_adoption_pct double
WITH catalogue AS (SELECT nullif(count(*), 0) AS size FROM product_features WHERE is_key)
SELECT
    strftime(usage_date, '%Y-%m') AS metric_month,
    account_id,
    count(*) AS event_count,
    count(DISTINCT user_id) AS active_seats,
    count(DISTINCT feature_code) FILTER (is_key) AS key_features_used,
    round((key_features_used * 100000 // (SELECT size FROM catalogue)) * 0.00001, 4) AS feature_adoption_pct
FROM distinct_events
GROUP BY metric_month, account_id
