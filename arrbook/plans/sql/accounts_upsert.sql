-- The accounts with their latest CRM edit applied.
-- returns: account_id string, account_name string, region string, segment string, acquisition_channel string,
--   signup_date date, initial_arr_usd double, owner_id bigint, last_change_id bigint
WITH candidates AS (
    SELECT account_id, account_name, region, segment FROM raw_accounts
    UNION ALL BY NAME
    SELECT * FROM raw_account_changes
)
SELECT candidates.*, change_id AS last_change_id, acquisition_channel, signup_date, initial_arr_usd
FROM candidates
LEFT JOIN raw_accounts USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
