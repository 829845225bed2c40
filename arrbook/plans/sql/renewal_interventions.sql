-- The latest renewal groups by interventions, null as the smallest value.
-- uses: renewal_windows
-- returns: list_position int, metric_month string, region string, segment string, renewal_window string,
--   accounts_due bigint, arr_due_usd double, intervention_accounts bigint
SELECT
    *,
    row_number() OVER (
        ORDER BY intervention_accounts DESC, arr_due_usd DESC,
            region NULLS FIRST, segment NULLS FIRST, renewal_window
    ) AS list_position
FROM renewal_windows
WHERE metric_month >= ALL (SELECT metric_month FROM renewal_windows)
