-- Paying months that no row follows in the next month.
-- uses: account_months
-- returns: account_id string, last_seen_month string, resumed_month string, missing_months int,
--   arr_usd double
WITH followed AS (
    SELECT *, lead(month_start) OVER (PARTITION BY account_id ORDER BY month_start) AS resumed
    FROM account_months
)
SELECT
    account_id,
    metric_month AS last_seen_month,
    strftime(resumed, '%Y-%m') AS resumed_month,
    date_diff('month', month_start, coalesce(resumed - INTERVAL 1 MONTH, latest_start)) AS missing_months,
    arr_usd
FROM followed
WHERE arr_usd > 0 AND month_start < latest_start AND resumed IS DISTINCT FROM month_start + INTERVAL 1 MONTH
