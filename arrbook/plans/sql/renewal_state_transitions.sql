-- Monthly moves between states, per segment.
-- uses: renewal_states
-- returns: segment string, from_state string, to_state string, transition_count bigint, transition_pct double
WITH counts AS (
    SELECT
        here.segment,
        here.state AS from_state,
        coalesce(there.state, 'lost') AS to_state,
        count(*) AS transition_count
    FROM renewal_states here
    LEFT JOIN renewal_states there
        ON there.account_id = here.account_id AND there.month_start = here.month_start + INTERVAL 1 MONTH
    WHERE here.month_start < here.latest_start
    GROUP BY ALL
)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY segment, from_state) AS transition_pct
FROM counts
