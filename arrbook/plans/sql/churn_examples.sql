-- Active, paying account-months and whether zero ARR followed in three months.
-- uses: risk_score_history
SELECT
    *,
    date_diff('month', month_start, latest_start) AS age,
    if(age < 3, NULL, EXISTS (
        SELECT 1 FROM account_months later
        WHERE later.account_id = scored.account_id
            AND later.arr_usd = 0
            AND date_diff('month', scored.month_start, later.month_start) BETWEEN 1 AND 3
    )::INT) AS churned
FROM risk_score_history scored
WHERE arr_usd > 0
