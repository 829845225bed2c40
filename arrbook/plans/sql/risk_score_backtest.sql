-- Churn per segment and band of past scores.
-- uses: churn_examples
-- returns: segment string, score_band bigint, scored_rows bigint, churned_rows bigint, churn_pct double,
--   churned_arr_usd double
SELECT
    segment,
    try_cast(floor(risk_score / 10) * 10 AS BIGINT) AS score_band,
    count(*) AS scored_rows,
    sum(churned) AS churned_rows,
    avg(churned) AS churn_pct,
    sum(churned * arr_usd) AS churned_arr_usd
FROM churn_examples
WHERE churned IS NOT NULL
GROUP BY ALL
