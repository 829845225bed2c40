-- Runs of consecutive active months.
-- uses: account_months
-- returns: account_id string, spell_no int, first_month string, last_month string, active_months int,
--   first_arr_usd double, last_arr_usd double, end_reason string
WITH active AS (
    SELECT
        m.*,
        count(*) FILTER (earlier.active_flag IS DISTINCT FROM 1)
            OVER (PARTITION BY m.account_id ORDER BY m.month_start) AS spell_no,
        CASE
            WHEN m.month_start = m.latest_start THEN 'ongoing'
            WHEN later.account_id IS NOT NULL THEN 'inactive'
            ELSE 'missing'
        END AS ending
    FROM account_months m
    LEFT JOIN account_months earlier
        ON earlier.account_id = m.account_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN account_months later
        ON later.account_id = m.account_id AND later.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE m.active_flag = 1
)
SELECT
    account_id,
    spell_no,
    min(metric_month) AS first_month,
    max(metric_month) AS last_month,
    count(*) AS active_months,
    first(arr_usd ORDER BY metric_month) AS first_arr_usd,
    last(arr_usd ORDER BY metric_month) AS last_arr_usd,
    last(ending ORDER BY metric_month) AS end_reason
FROM active
GROUP BY ALL
