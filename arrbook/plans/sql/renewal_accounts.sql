-- Active account-months with their window and warning signals.
-- uses: account_months
-- returns: metric_month string, region string, segment string, account_id string, account_name string,
--   arr_usd double, utilization_pct double, feature_adoption_pct double, csat_score double,
--   support_tickets bigint, renewal_due_in_days int, renewal_window string, intervention_flag int
SELECT
    *,
    ['0-30 days', '31-60 days', '61-90 days', '91-180 days', '181+ days'][
        5 - len([bound FOR bound IN [30, 60, 90, 180] IF renewal_due_in_days <= bound])
    ] AS renewal_window,
    concat_ws(
        ',',
        if(utilization_pct < 0.45, 'low_use', NULL),
        if(feature_adoption_pct < 0.4, 'low_adoption', NULL),
        if(csat_score < 72, 'low_satisfaction', NULL),
        if(support_tickets >= 8, 'many_tickets', NULL)
    ) AS reasons,
    (reasons <> '')::INT AS intervention_flag
FROM account_months
WHERE active_flag = 1
