-- Activation per channel over three signup months.
-- uses: signups
-- returns: cohort_month string, acquisition_channel string, new_accounts bigint, activated_accounts bigint,
--   activation_pct double, channel_rank int
WITH anchors AS (
    SELECT DISTINCT cohort_month, date_trunc('month', signup_date) AS anchor, acquisition_channel FROM signups
),
rates AS (
    SELECT
        anchors.cohort_month,
        anchors.acquisition_channel,
        count(*) AS new_accounts,
        count(*) FILTER (is_activated) AS activated_accounts,
        round((activated_accounts * 100000 // new_accounts) * 0.00001, 4) AS activation_pct
    FROM anchors
    JOIN signups
        ON signups.acquisition_channel IS NOT DISTINCT FROM anchors.acquisition_channel
        AND date_diff('month', signup_date, anchor) BETWEEN 0 AND 2
    GROUP BY anchors.cohort_month, anchors.acquisition_channel
)
SELECT *, rank() OVER (PARTITION BY cohort_month ORDER BY activation_pct DESC) AS channel_rank FROM rates
