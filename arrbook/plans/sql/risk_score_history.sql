-- The score and its terms for every active account-month.
-- uses: account_months
-- returns: metric_month string, account_id string, seat_loss_points double, support_points double,
--   satisfaction_points double, renewal_points double, low_use_points double, risk_score double,
--   score_change double
WITH scored AS (
    SELECT
        *,
        0.45 * greatest(prior_active_seats - active_seats, 0) AS seat_loss_points,
        if(support_tickets < 8, 0.9, 1.8) * support_tickets AS support_points,
        1.2 * greatest(72 - csat_score, 0) AS satisfaction_points,
        if(renewal_due_in_days <= 90, 18, 0) AS renewal_points,
        if(utilization_pct < 0.45, 14, 0) AS low_use_points,
        round(seat_loss_points + support_points + satisfaction_points + renewal_points + low_use_points, 1)
            AS risk_score
    FROM account_months
    WHERE active_flag = 1
)
SELECT *, risk_score - lag(risk_score) OVER (PARTITION BY account_id ORDER BY metric_month) AS score_change
FROM scored
