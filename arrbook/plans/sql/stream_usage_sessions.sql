-- Each seat's events, cut wherever they pause for over half an hour.
-- uses: distinct_events
-- returns: account_id string, user_id bigint, session_start timestamp, session_end timestamp,
--   event_count bigint
WITH paused AS (
    SELECT *, epoch_us(event_at) - epoch_us(lag(event_at) OVER seat) > 1800000000 AS starts_session
    FROM distinct_events
    WHERE user_id IS NOT NULL
    WINDOW seat AS (PARTITION BY account_id, user_id ORDER BY event_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_session) OVER (PARTITION BY account_id, user_id ORDER BY event_at) AS run
    FROM paused
)
SELECT
    account_id,
    user_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    count(*) AS event_count
FROM numbered
GROUP BY account_id, user_id, run
