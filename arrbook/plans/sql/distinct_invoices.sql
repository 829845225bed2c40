-- Each invoice once, with its month.
SELECT DISTINCT *, strftime(invoice_date, '%Y-%m') AS metric_month
FROM raw_invoices
