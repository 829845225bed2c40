-- Each month's churn and how much of it returned.
-- uses: arr_movements
-- returns: churn_month string, segment string, churned_accounts bigint, churn_arr_usd double,
--   won_back_accounts bigint, won_back_arr_usd double, winback_pct double, avg_months_away double
SELECT
    lost.metric_month AS churn_month,
    lost.segment,
    count(*) AS churned_accounts,
    sum(lost.churn_arr_usd) AS churn_arr_usd,
    count(back.account_id) AS won_back_accounts,
    coalesce(sum(back.arr_usd), 0) AS won_back_arr_usd,
    count(back.account_id) / count(*) AS winback_pct,
    avg(date_diff('month', lost.month_start, back.month_start)) AS avg_months_away
FROM arr_movements lost
ASOF LEFT JOIN (SELECT * FROM account_months WHERE arr_usd > 0) back
    ON back.account_id = lost.account_id AND lost.month_start < back.month_start
WHERE lost.churn_arr_usd > 0
GROUP BY ALL
