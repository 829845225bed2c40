-- What last year's paying accounts pay now.
-- uses: account_months
-- returns: metric_month string, segment string, opening_accounts bigint, retained_accounts bigint,
--   opening_arr_usd double, gross_retention_pct double, net_retention_pct double
WITH pairs AS (
    SELECT
        strftime(early.month_start + INTERVAL 12 MONTH, '%Y-%m') AS metric_month,
        early.segment,
        early.arr_usd AS opening,
        if(late.arr_usd > 0, late.arr_usd, 0) AS closing
    FROM account_months early
    LEFT JOIN account_months late
        ON late.account_id = early.account_id AND late.month_start = early.month_start + INTERVAL 12 MONTH
    WHERE early.arr_usd > 0 AND early.month_start + INTERVAL 12 MONTH <= early.latest_start
)
SELECT
    metric_month,
    segment,
    count(*) AS opening_accounts,
    count(*) FILTER (closing > 0) AS retained_accounts,
    sum(opening) AS opening_arr_usd,
    sum(least(opening, closing)) / sum(opening) AS gross_retention_pct,
    sum(closing) / sum(opening) AS net_retention_pct
FROM pairs
GROUP BY ALL
