-- The share of each month's ARR that its largest accounts hold.
-- uses: account_months
-- returns: metric_month string, paying_accounts bigint, arr_usd double, top_ten_share double,
--   top_decile_share double, accounts_for_80_pct bigint
WITH ranked AS (
    SELECT
        metric_month,
        row_number() OVER largest_first AS place,
        sum(arr_usd) OVER largest_first AS so_far,
        count(*) OVER (PARTITION BY metric_month) AS paying_accounts,
        sum(arr_usd) OVER (PARTITION BY metric_month) AS month_arr
    FROM account_months
    WHERE arr_usd > 0
    WINDOW largest_first AS (PARTITION BY metric_month ORDER BY arr_usd DESC, account_id)
)
SELECT
    metric_month,
    paying_accounts,
    month_arr AS arr_usd,
    max(so_far) FILTER (place <= 10) / month_arr AS top_ten_share,
    max(so_far) FILTER (place <= ceil(paying_accounts / 10)) / month_arr AS top_decile_share,
    min(place) FILTER (so_far >= 0.8 * month_arr) AS accounts_for_80_pct
FROM ranked
GROUP BY metric_month, paying_accounts, month_arr
