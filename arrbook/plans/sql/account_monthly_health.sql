-- The account-month fact with billing.
-- uses: account_months, invoice_monthly
-- returns: metric_month string, account_id string, account_name string, region string, segment string,
--   acquisition_channel string, signup_date date, initial_arr_usd double, arr_usd double, active_flag int,
--   seats_purchased bigint, active_seats bigint, utilization_pct double, feature_adoption_pct double,
--   support_tickets bigint, csat_score double, renewal_due_in_days int, invoiced_amount_usd double,
--   avg_discount_pct double, avg_days_to_pay double, prior_arr_usd double, prior_active_seats bigint
SELECT account_months.*, coalesce(COLUMNS('^(invoiced|avg)_.*'), 0) AS '\0'
FROM account_months
LEFT JOIN invoice_monthly USING (account_id, metric_month)
