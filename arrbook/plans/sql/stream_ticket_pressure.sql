-- The eighth ticket of each account-month.
-- uses: distinct_tickets
-- returns: account_id string, metric_month string, support_tickets bigint, eighth_ticket_id bigint,
--   reached_at timestamp
SELECT
    account_id,
    metric_month,
    count(*) OVER (PARTITION BY account_id, metric_month) AS support_tickets,
    ticket_id AS eighth_ticket_id,
    opened_at AS reached_at
FROM distinct_tickets
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, metric_month ORDER BY opened_at, ticket_id) = 8
