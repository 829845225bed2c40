-- The renewal mart of the current accounts and the merged metrics, with measures from events and tickets.
-- uses: accounts_upsert, merged_metrics, monthly_usage_extract, monthly_support_extract
-- returns: metric_month string, region string, segment string, renewal_window string, accounts_due bigint,
--   arr_due_usd double, avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, intervention_accounts bigint
WITH raw_accounts AS (SELECT * FROM accounts_upsert),
covered AS (
    SELECT
        *,
        metric_month IN (SELECT metric_month FROM monthly_usage_extract) AS has_usage,
        metric_month IN (SELECT metric_month FROM monthly_support_extract) AS has_support
    FROM merged_metrics
),
raw_monthly_metrics AS (
    SELECT covered.* REPLACE (
        if(has_usage, coalesce(used.active_seats, 0), covered.active_seats) AS active_seats,
        if(has_usage, coalesce(used.feature_adoption_pct, 0), covered.feature_adoption_pct) AS feature_adoption_pct,
        if(has_support, coalesce(helped.support_tickets, 0), covered.support_tickets) AS support_tickets,
        if(has_support, helped.csat_score, covered.csat_score) AS csat_score
    )
    FROM covered
    LEFT JOIN monthly_usage_extract AS used USING (metric_month, account_id)
    LEFT JOIN monthly_support_extract AS helped USING (metric_month, account_id)
)
SELECT * FROM {{renewal_windows}}
