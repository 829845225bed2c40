-- Billing per account and month.
-- uses: distinct_invoices
-- returns: account_id string, metric_month string, invoiced_amount_usd double, avg_discount_pct double,
--   avg_days_to_pay double
SELECT
    account_id,
    metric_month,
    sum(amount_usd) AS invoiced_amount_usd,
    sum(discount_pct) / nullif(count(discount_pct), 0) AS avg_discount_pct,
    sum(days_to_pay) / nullif(count(days_to_pay), 0) AS avg_days_to_pay,
    count(*) AS invoice_count
FROM distinct_invoices
GROUP BY ALL
