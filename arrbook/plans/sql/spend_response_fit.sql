-- The least-squares line of signups on spend, from exact sums.
-- uses: channel_efficiency
-- returns: region string, acquisition_channel string, month_count bigint, accounts_per_thousand_usd double,
--   base_accounts double, r_squared double
WITH points AS (
    SELECT region, acquisition_channel, (spend_usd * 100)::HUGEINT AS x, new_accounts AS y
    FROM channel_efficiency
    WHERE region IS NOT NULL AND acquisition_channel IS NOT NULL AND spend_usd IS NOT NULL
),
moments AS (
    SELECT
        region,
        acquisition_channel,
        count(*) AS month_count,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM points
    GROUP BY ALL
)
SELECT
    *,
    xy / xx * 100000 AS accounts_per_thousand_usd,
    mean_y - xy / xx * mean_x AS base_accounts,
    xy * xy / (xx * yy) AS r_squared
FROM moments
