-- The ten largest renewal groups of the latest month, nulls last.
-- uses: renewal_windows
-- returns: list_position int, metric_month string, region string, segment string, renewal_window string,
--   accounts_due bigint, arr_due_usd double, avg_utilization_pct double, avg_feature_adoption_pct double,
--   avg_csat_score double, avg_support_tickets double, intervention_accounts bigint
SELECT
    *,
    row_number() OVER (
        ORDER BY arr_due_usd DESC, intervention_accounts DESC, region, segment, renewal_window
    ) AS list_position
FROM renewal_windows
WHERE metric_month = (SELECT max(metric_month) FROM account_months)
QUALIFY list_position <= 10
