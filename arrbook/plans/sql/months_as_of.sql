-- Each account-month with the last CRM edit made before the month ended.
-- uses: account_months
SELECT m.*, c AS edit, c.change_id IS NOT NULL AS is_edited
FROM account_months m
LEFT JOIN raw_account_changes c
    ON c.account_id = m.account_id AND epoch_us(c.changed_at) < epoch_us(m.month_start + INTERVAL 1 MONTH)
QUALIFY row_number() OVER (
    PARTITION BY m.account_id, m.metric_month ORDER BY c.changed_at DESC, c.change_id DESC
) = 1
