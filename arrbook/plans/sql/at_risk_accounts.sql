-- The scores of the latest month.
-- uses: risk_score_history
-- returns: metric_month string, account_id string, account_name string, region string, segment string,
--   acquisition_channel string, arr_usd double, utilization_pct double, feature_adoption_pct double,
--   support_tickets bigint, csat_score double, renewal_due_in_days int, risk_score double
SELECT * FROM risk_score_history WHERE month_start = latest_start
