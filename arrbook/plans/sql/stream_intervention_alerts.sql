-- Flagged account-months close to renewal.
-- uses: renewal_accounts
-- returns: metric_month string, account_id string, account_name string, region string, segment string,
--   arr_usd double, renewal_window string, reasons string
SELECT * FROM renewal_accounts WHERE intervention_flag = 1 AND renewal_due_in_days <= 90
