-- The fact, rebuilt in full from the merged metrics.
-- uses: merged_metrics
-- returns: metric_month string, account_id string, account_name string, region string, segment string,
--   acquisition_channel string, signup_date date, initial_arr_usd double, arr_usd double, active_flag int,
--   seats_purchased bigint, active_seats bigint, utilization_pct double, feature_adoption_pct double,
--   support_tickets bigint, csat_score double, renewal_due_in_days int, invoiced_amount_usd double,
--   avg_discount_pct double, avg_days_to_pay double, prior_arr_usd double, prior_active_seats bigint
WITH raw_monthly_metrics AS (SELECT * FROM merged_metrics)
SELECT * FROM {{account_monthly_health}}
