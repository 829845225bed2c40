-- Distinct metrics of known accounts, with utilization and the previous row's values.
SELECT
    *,
    (metric_month || '-01')::DATE AS month_start,
    date_diff('month', signup_date, month_start) AS months_since_signup,
    round((active_seats * 100000 // nullif(seats_purchased, 0)) * 0.00001, 4) AS utilization_pct,
    lag(arr_usd) OVER timeline AS prior_arr_usd,
    lag(active_seats) OVER timeline AS prior_active_seats,
    (max(metric_month) OVER () || '-01')::DATE AS latest_start
FROM (SELECT DISTINCT * FROM raw_monthly_metrics)
JOIN raw_accounts USING (account_id)
WINDOW timeline AS (PARTITION BY account_id ORDER BY metric_month)
