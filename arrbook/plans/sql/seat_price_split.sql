-- Net expansion by cause.
-- uses: arr_movements
-- returns: metric_month string, segment string, changed_accounts bigint, net_expansion_usd double,
--   seat_effect_usd double, price_effect_usd double, unattributed_usd double
WITH seated AS (
    SELECT *, lag(seats_purchased) OVER (PARTITION BY account_id ORDER BY metric_month) AS prior_seats
    FROM arr_movements
),
effects AS (
    SELECT
        metric_month,
        segment,
        expansion_arr_usd - contraction_arr_usd AS net,
        CASE WHEN seats_purchased > 0 AND prior_seats > 0 THEN
            round((seats_purchased - prior_seats) * (prior_arr_usd * 1000)::BIGINT // prior_seats * 0.001, 2)
        END AS by_seats
    FROM seated
)
SELECT
    metric_month,
    segment,
    count(*) AS changed_accounts,
    sum(net) AS net_expansion_usd,
    coalesce(sum(by_seats), 0) AS seat_effect_usd,
    coalesce(sum(net) FILTER (by_seats IS NULL), 0) AS unattributed_usd,
    net_expansion_usd - seat_effect_usd - unattributed_usd AS price_effect_usd
FROM effects
WHERE net <> 0
GROUP BY metric_month, segment
