-- Discounts and payment speed per month and segment.
-- uses: distinct_invoices
-- returns: invoice_month string, segment string, invoice_count bigint, unpaid_invoices bigint,
--   invoiced_usd double, weighted_discount_pct double, median_days_to_pay int, p90_days_to_pay int
SELECT
    metric_month AS invoice_month,
    segment,
    count(*) AS invoice_count,
    count(*) - count(days_to_pay) AS unpaid_invoices,
    sum(amount_usd) AS invoiced_usd,
    sum(amount_usd::DECIMAL(28, 2) * discount_pct) / sum(amount_usd) FILTER (discount_pct IS NOT NULL)
        AS weighted_discount_pct,
    list(days_to_pay ORDER BY days_to_pay)[(count(days_to_pay) + 1) // 2] AS median_days_to_pay,
    list(days_to_pay ORDER BY days_to_pay)[(count(days_to_pay) * 9 + 9) // 10] AS p90_days_to_pay
FROM distinct_invoices
JOIN raw_accounts USING (account_id)
WHERE invoice_date IS NOT NULL AND amount_usd > 0
GROUP BY ALL
