-- Rows checked and offenders per source rule.
-- returns: table_name string, rule_name string, rows_checked bigint, violations bigint
WITH counts(table_name, rows_checked, offenders) AS (
    SELECT 'raw_accounts', count(*), MAP {
        'missing_attribute':
            count(*) FILTER (region || segment || acquisition_channel || signup_date IS NULL),
        'no_metrics': count(*) FILTER (account_id NOT IN (SELECT account_id FROM raw_monthly_metrics))
    }
    FROM raw_accounts
    UNION ALL
    SELECT 'raw_monthly_metrics', count(*), MAP {
        'repeated': count(*) - count(DISTINCT (m.account_id, metric_month)),
        'unknown_account': count(*) - count(a.account_id),
        'before_signup': count(*) FILTER (metric_month < strftime(signup_date, '%Y-%m')),
        'negative_arr': count(*) FILTER (arr_usd < 0),
        'flag_mismatch': count(*) FILTER ((active_flag = 1) <> (arr_usd > 0)),
        'adoption_range': count(*) FILTER (feature_adoption_pct < 0 OR feature_adoption_pct > 1)
    }
    FROM raw_monthly_metrics m
    LEFT JOIN raw_accounts a USING (account_id)
    UNION ALL
    SELECT 'raw_invoices', count(*), MAP {
        'repeated': count(*) - count(DISTINCT invoice_id),
        'unknown_account': count(*) - count(a.account_id),
        'undated': count(*) - count(invoice_date)
    }
    FROM raw_invoices
    LEFT JOIN raw_accounts a USING (account_id)
    UNION ALL
    SELECT 'raw_marketing_spend', count(*), MAP {
        'negative_spend': count(*) FILTER (spend_usd < 0),
        'qualified_over_leads': count(*) FILTER (sql_generated > leads_generated)
    }
    FROM raw_marketing_spend
)
SELECT *, unnest(map_keys(offenders)) AS rule_name, unnest(map_values(offenders)) AS violations FROM counts
