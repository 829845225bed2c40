-- Key features unused in three months.
-- uses: at_risk_accounts, distinct_events
-- returns: account_id string, risk_score double, recent_events bigint, gap_count bigint, gap_features string
WITH recent AS (
    SELECT a.account_id, risk_score, count(event_id) AS recent_events, list(DISTINCT feature_code) AS used
    FROM at_risk_accounts a
    LEFT JOIN distinct_events e
        ON e.account_id = a.account_id AND date_diff('month', usage_date, month_start) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT
    account_id,
    risk_score,
    recent_events,
    count(feature_code) AS gap_count,
    coalesce(string_agg(feature_code, ',' ORDER BY feature_code), '') AS gap_features
FROM recent
LEFT JOIN product_features ON is_key AND NOT list_contains(used, feature_code)
GROUP BY ALL
