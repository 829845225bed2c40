-- The Kaplan-Meier curve per segment.
-- uses: account_months
-- returns: segment string, tenure_months int, exposed_accounts bigint, lost_accounts bigint,
--   survival_pct double
WITH lives AS (
    SELECT
        segment,
        max(month_start) < latest_start AS is_lost,
        date_diff('month', min(month_start), max(month_start)) + is_lost::INT AS tenure_months
    FROM account_months
    WHERE active_flag = 1
    GROUP BY account_id, segment, latest_start
),
steps AS (
    SELECT
        segment,
        tenure_months,
        sum(count(*)) OVER (PARTITION BY segment ORDER BY tenure_months DESC) AS exposed_accounts,
        count(*) FILTER (is_lost) AS lost_accounts
    FROM lives
    GROUP BY segment, tenure_months
)
SELECT
    *,
    product(1 - lost_accounts / exposed_accounts) OVER (PARTITION BY segment ORDER BY tenure_months)
        AS survival_pct
FROM steps
