-- Each scored account's tickets of three months.
-- uses: at_risk_accounts, distinct_tickets
-- returns: account_id string, risk_score double, recent_tickets bigint, open_tickets bigint,
--   top_theme string, top_theme_tickets bigint
WITH themes AS (
    SELECT
        a.account_id,
        risk_score,
        theme,
        count(ticket_id) AS tickets,
        count(ticket_id) FILTER (closed_at IS NULL) AS still_open
    FROM at_risk_accounts a
    LEFT JOIN distinct_tickets t
        ON t.account_id = a.account_id
        AND t.metric_month BETWEEN strftime(a.month_start - INTERVAL 2 MONTH, '%Y-%m') AND a.metric_month
    GROUP BY ALL
)
SELECT
    account_id,
    risk_score,
    sum(tickets) AS recent_tickets,
    sum(still_open) AS open_tickets,
    first(theme ORDER BY tickets DESC, theme) FILTER (theme IS NOT NULL) AS top_theme,
    coalesce(max(tickets) FILTER (theme IS NOT NULL), 0) AS top_theme_tickets
FROM themes
GROUP BY ALL
