-- Each invoice with its account's running and trailing totals.
-- uses: distinct_invoices
-- returns: invoice_id string, account_id string, invoice_date date, amount_usd double, entry_no bigint,
--   running_total_usd double, trailing_year_usd double
SELECT
    *,
    row_number() OVER statement AS entry_no,
    sum(coalesce(amount_usd, 0)) OVER statement AS running_total_usd,
    sum(coalesce(amount_usd, 0)) OVER past_year AS trailing_year_usd
FROM distinct_invoices
WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL
WINDOW
    statement AS (PARTITION BY account_id ORDER BY invoice_date, invoice_id),
    past_year AS (PARTITION BY account_id ORDER BY invoice_date RANGE INTERVAL 364 DAY PRECEDING)
