-- Tickets, ratings and time to close per account and month.
-- uses: distinct_tickets
-- returns: metric_month string, account_id string, support_tickets bigint, open_tickets bigint,
--   csat_score double, median_hours_to_close double
SELECT
    metric_month,
    account_id,
    count(*) AS support_tickets,
    count(*) - count(closed_at) AS open_tickets,
    round(((sum(csat_score) * 1000)::BIGINT // count(csat_score)) * 0.001, 2) AS csat_score,
    median(epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000 AS median_hours_to_close
FROM distinct_tickets
WHERE account_id IS NOT NULL
GROUP BY ALL
