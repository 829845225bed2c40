-- The 25 riskiest accounts.
-- uses: at_risk_accounts
-- returns: list_position int, account_id string, account_name string, region string, arr_usd double,
--   risk_score double, renewal_due_in_days int
SELECT *, row_number() OVER (ORDER BY risk_score DESC, arr_usd DESC, account_id) AS list_position
FROM at_risk_accounts
QUALIFY list_position <= 25
