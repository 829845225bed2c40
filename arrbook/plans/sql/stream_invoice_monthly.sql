-- Billing per account and month, for invoices that have both.
-- uses: invoice_monthly
-- returns: account_id string, metric_month string, invoice_count bigint, invoiced_amount_usd double,
--   avg_discount_pct double, avg_days_to_pay double
SELECT * FROM invoice_monthly WHERE account_id IS NOT NULL AND metric_month IS NOT NULL
