-- The headline findings.
-- uses: region_watchlist, segment_watchlist, cohort_focus, meaningful_campaigns, risk_queue, renewal_windows,
--   revenue_bridge
-- returns: finding string, subject string, figure double
WITH picks(finding, parts, figure) AS (
    SELECT 'top_region', [region], renewal_exposure_usd::DOUBLE FROM region_watchlist WHERE list_position = 1
    UNION ALL
    SELECT 'top_segment', [segment], renewal_exposure_usd FROM segment_watchlist WHERE list_position = 1
    UNION ALL
    SELECT 'weakest_cohort', [cohort_month, months_since_signup::TEXT], retention_pct
    FROM cohort_focus
    WHERE list_position = 1
    UNION ALL
    SELECT 'top_risk_account', [account_id, account_name, region], risk_score
    FROM risk_queue
    WHERE list_position = 1
    UNION ALL (
        SELECT 'top_channel', [cohort_month, region, acquisition_channel] AS parts, ninety_day_activation_pct
        FROM meaningful_campaigns
        ORDER BY ninety_day_activation_pct DESC, new_accounts DESC, cac_proxy_usd, parts
        LIMIT 1
    )
    UNION ALL (
        SELECT 'top_renewal_group', [region, segment, renewal_window], intervention_accounts
        FROM renewal_windows
        WHERE metric_month = (SELECT max(metric_month) FROM account_months)
        ORDER BY intervention_accounts DESC, arr_due_usd DESC, region, segment, renewal_window
        LIMIT 1
    )
    UNION ALL
    SELECT
        unnest(['latest_new_arr', 'latest_expansion_arr', 'latest_churn_arr']),
        [metric_month],
        unnest([new_arr_usd, expansion_arr_usd, churn_arr_usd])
    FROM revenue_bridge
    WHERE metric_month = (SELECT max(metric_month) FROM account_months)
)
SELECT *, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS subject FROM picks
