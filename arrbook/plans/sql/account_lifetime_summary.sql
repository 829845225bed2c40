-- One profile per account.
-- uses: account_months, distinct_invoices
-- returns: account_id string, account_name string, active_months bigint, first_active_month string,
--   last_active_month string, peak_arr_usd double, peak_month string, last_arr_usd double,
--   invoice_count bigint, invoiced_usd double, unpaid_usd double
WITH history AS (
    SELECT
        account_id,
        count(*) FILTER (active_flag = 1) AS active_months,
        min(metric_month) FILTER (active_flag = 1) AS first_active_month,
        max(metric_month) FILTER (active_flag = 1) AS last_active_month,
        max(arr_usd) AS peak_arr_usd,
        first(metric_month ORDER BY arr_usd DESC, metric_month) FILTER (arr_usd IS NOT NULL) AS peak_month,
        last(arr_usd ORDER BY metric_month) AS last_arr_usd
    FROM raw_accounts
    LEFT JOIN account_months USING (account_id)
    GROUP BY ALL
),
billing AS (
    SELECT
        account_id,
        account_name,
        count(invoice_id) AS invoice_count,
        coalesce(sum(amount_usd), 0) AS invoiced_usd,
        coalesce(sum(amount_usd) FILTER (days_to_pay IS NULL), 0) AS unpaid_usd
    FROM raw_accounts
    LEFT JOIN distinct_invoices USING (account_id)
    GROUP BY ALL
)
SELECT * FROM history JOIN billing USING (account_id)
