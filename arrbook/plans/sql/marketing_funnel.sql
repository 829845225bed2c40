-- Spend, leads, signups and activation per quarter and channel.
-- uses: signups
-- returns: calendar_quarter string, acquisition_channel string, spend_usd double, leads_generated bigint,
--   sql_generated bigint, new_accounts bigint, activated_accounts bigint, qualified_pct double,
--   win_pct double, cost_per_activated_usd double
WITH entries AS (
    SELECT *, (spend_month || '-01')::DATE AS entry_date, channel AS acquisition_channel
    FROM raw_marketing_spend
    UNION ALL BY NAME
    SELECT *, signup_date AS entry_date FROM signups WHERE signup_date IS NOT NULL
),
totals AS (
    SELECT
        year(entry_date) || '-Q' || quarter(entry_date) AS calendar_quarter,
        acquisition_channel,
        coalesce(sum(COLUMNS('^spend_usd$|^.*_generated$')), 0) AS '\0',
        count(account_id) AS new_accounts,
        count(*) FILTER (is_activated) AS activated_accounts
    FROM entries
    GROUP BY ALL
)
SELECT
    *,
    sql_generated / nullif(leads_generated, 0) AS qualified_pct,
    new_accounts / nullif(sql_generated, 0) AS win_pct,
    spend_usd / nullif(activated_accounts, 0) AS cost_per_activated_usd
FROM totals
