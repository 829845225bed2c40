-- Invoices open at each month end.
-- uses: distinct_invoices
-- returns: closing_month string, region string, age_bucket string, open_invoices bigint,
--   open_amount_usd double
WITH charges AS (
    SELECT *
    FROM distinct_invoices
    LEFT JOIN raw_accounts USING (account_id)
    WHERE invoice_date IS NOT NULL AND amount_usd > 0
),
closings AS (
    SELECT
        last_day(unnest(
            generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH)
        )) AS closing_day
    FROM charges
)
SELECT
    strftime(closing_day, '%Y-%m') AS closing_month,
    region,
    CASE
        WHEN closing_day - invoice_date > 180 THEN '181+ days'
        WHEN closing_day - invoice_date > 90 THEN '91-180 days'
        WHEN closing_day - invoice_date > 60 THEN '61-90 days'
        WHEN closing_day - invoice_date > 30 THEN '31-60 days'
        ELSE '0-30 days'
    END AS age_bucket,
    count(*) AS open_invoices,
    sum(amount_usd) AS open_amount_usd
FROM charges
JOIN closings ON invoice_date <= closing_day
WHERE days_to_pay IS NULL OR days_to_pay > closing_day - invoice_date
GROUP BY ALL
