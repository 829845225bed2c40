-- Each month's charges by the 30-day periods that they took to be paid.
-- uses: distinct_invoices
-- returns: invoice_month string, periods_to_pay int, invoice_count bigint, amount_usd double,
--   collected_pct double
WITH periods AS (
    SELECT
        metric_month AS invoice_month,
        if(days_to_pay < 0, 0, (days_to_pay::BIGINT + 29) // 30) AS periods_to_pay,
        count(*) AS invoice_count,
        sum(amount_usd) AS amount_usd
    FROM distinct_invoices
    WHERE invoice_date IS NOT NULL AND amount_usd > 0
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN periods_to_pay IS NOT NULL THEN
        sum(amount_usd) OVER (PARTITION BY invoice_month ORDER BY periods_to_pay)
        / sum(amount_usd) OVER (PARTITION BY invoice_month)
    END AS collected_pct
FROM periods
