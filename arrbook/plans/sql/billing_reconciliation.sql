-- Account-months whose billing does not match their ARR.
-- uses: distinct_invoices
-- returns: account_id string, metric_month string, issue string, arr_usd double, invoice_count bigint,
--   invoiced_amount_usd double
WITH entries AS (
    SELECT account_id, metric_month, arr_usd FROM raw_monthly_metrics
    UNION ALL BY NAME
    SELECT account_id, metric_month, amount_usd FROM distinct_invoices
),
matched AS (
    SELECT
        account_id,
        metric_month,
        max(arr_usd) AS arr_usd,
        count(amount_usd) AS invoice_count,
        coalesce(sum(amount_usd), 0) AS invoiced_amount_usd
    FROM entries
    WHERE account_id IS NOT NULL AND metric_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN arr_usd > 0 AND invoice_count = 0 THEN 'unbilled'
        WHEN invoice_count > 0 AND coalesce(arr_usd, 0) <= 0 THEN 'no_subscription'
        WHEN arr_usd > 0 AND abs(12 * invoiced_amount_usd - arr_usd) * 25 > arr_usd THEN 'off_contract'
    END AS issue
FROM matched
WHERE issue IS NOT NULL
