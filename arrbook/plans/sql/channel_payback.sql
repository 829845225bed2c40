-- When each campaign's invoices first cover its spend.
-- uses: channel_efficiency, distinct_invoices
-- returns: cohort_month string, region string, acquisition_channel string, spend_usd double,
--   new_accounts bigint, invoiced_usd double, payback_months int
WITH billed AS (
    SELECT
        cohort_month,
        region,
        acquisition_channel,
        amount_usd,
        date_diff('month', signup_date, invoice_date) AS months_in,
        sum(amount_usd) OVER (
            PARTITION BY cohort_month, region, acquisition_channel ORDER BY metric_month
        ) AS earned
    FROM signups
    JOIN distinct_invoices USING (account_id)
    WHERE amount_usd IS NOT NULL AND metric_month >= cohort_month
)
SELECT
    cohort_month,
    region,
    acquisition_channel,
    spend_usd,
    new_accounts,
    coalesce(sum(amount_usd), 0) AS invoiced_usd,
    min(months_in) FILTER (earned >= spend_usd) AS payback_months
FROM channel_efficiency
LEFT JOIN billed USING (cohort_month, region, acquisition_channel)
WHERE spend_usd > 0 AND region IS NOT NULL AND acquisition_channel IS NOT NULL
GROUP BY ALL
