-- The monthly scorecard of every region and of every segment.
-- uses: account_months
WITH members AS (
    SELECT 'region' AS dimension, region AS member, * FROM account_months
    UNION ALL
    SELECT 'segment', segment, * FROM account_months
),
totals AS (
    SELECT
        dimension,
        member,
        metric_month,
        count(*) FILTER (active_flag = 1) AS active_accounts,
        sum(arr_usd) AS arr_usd,
        sum(if(renewal_due_in_days <= 90, arr_usd, 0)) AS renewal_exposure_usd,
        (sum(arr_usd) * 100)::HUGEINT AS cents,
        (sum(utilization_pct) * 100000)::BIGINT // count(utilization_pct) AS utilization,
        (sum(feature_adoption_pct) * 100000)::BIGINT // count(feature_adoption_pct) AS adoption,
        (sum(csat_score) * 1000)::BIGINT // count(csat_score) AS satisfaction,
        (sum(support_tickets) * 1000)::BIGINT // count(support_tickets) AS tickets
    FROM members
    GROUP BY dimension, member, metric_month
)
SELECT
    * EXCLUDE (cents, utilization, adoption, satisfaction, tickets),
    round(utilization * 0.00001, 4) AS avg_utilization_pct,
    round(adoption * 0.00001, 4) AS avg_feature_adoption_pct,
    round(satisfaction * 0.001, 2) AS avg_csat_score,
    round(tickets * 0.001, 2) AS avg_support_tickets,
    round((cents * 100000 // nullif(lag(cents) OVER history, 0))::BIGINT * 0.00001, 4) AS arr_ratio
FROM totals
WINDOW history AS (PARTITION BY dimension, member ORDER BY metric_month)
