-- Category values that are variants of a more common spelling.
-- returns: category string, spelling string, accounts bigint, bookings bigint, usual_spelling string
WITH mentions(category, spelling, is_account) AS (
    SELECT 'region', region, true FROM raw_accounts
    UNION ALL SELECT 'segment', segment, true FROM raw_accounts
    UNION ALL SELECT 'acquisition_channel', acquisition_channel, true FROM raw_accounts
    UNION ALL SELECT 'region', region, false FROM raw_marketing_spend
    UNION ALL SELECT 'acquisition_channel', channel, false FROM raw_marketing_spend
)
SELECT
    category,
    spelling,
    count(*) FILTER (is_account) AS accounts,
    count(*) FILTER (NOT is_account) AS bookings,
    first(spelling) OVER (PARTITION BY category, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
        AS usual_spelling
FROM mentions
GROUP BY category, spelling
QUALIFY spelling <> usual_spelling
