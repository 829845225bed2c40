-- Engagement per day, region and product area.
-- uses: distinct_events
-- returns: usage_date date, region string, product_area string, event_count bigint, active_accounts bigint,
--   late_events bigint
SELECT
    usage_date,
    region,
    product_area,
    count(*) AS event_count,
    count(DISTINCT account_id) AS active_accounts,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_at) > 86400000000) AS late_events
FROM distinct_events
JOIN raw_accounts USING (account_id)
GROUP BY ALL
