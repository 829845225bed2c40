-- Totals and means per month and renewal group.
-- uses: renewal_accounts
-- returns: metric_month string, region string, segment string, renewal_window string, accounts_due bigint,
--   arr_due_usd double, avg_utilization_pct double, avg_feature_adoption_pct double, avg_csat_score double,
--   avg_support_tickets double, intervention_accounts bigint
SELECT
    metric_month,
    region,
    segment,
    renewal_window,
    count(*) AS accounts_due,
    count(*) FILTER (intervention_flag = 1) AS intervention_accounts,
    sum(arr_usd) AS arr_due_usd,
    round(((sum(utilization_pct) * 100000)::BIGINT // count(utilization_pct)) * 0.00001, 4)
        AS avg_utilization_pct,
    round(((sum(feature_adoption_pct) * 100000)::BIGINT // count(feature_adoption_pct)) * 0.00001, 4)
        AS avg_feature_adoption_pct,
    round(((sum(csat_score) * 1000)::BIGINT // count(csat_score)) * 0.001, 2) AS avg_csat_score,
    round(((sum(support_tickets) * 1000)::BIGINT // count(support_tickets)) * 0.001, 2) AS avg_support_tickets
FROM renewal_accounts
GROUP BY ALL
