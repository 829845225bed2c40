-- The ten riskiest accounts.
-- uses: accounts_to_review
-- returns: list_position int, metric_month string, account_id string, account_name string, region string,
--   segment string, acquisition_channel string, arr_usd double, utilization_pct double,
--   feature_adoption_pct double, support_tickets bigint, csat_score double, renewal_due_in_days int,
--   risk_score double
SELECT * FROM accounts_to_review WHERE list_position <= 10
