-- The versions of each account in the CRM feed.
-- returns: account_id string, version_no int, account_name string, region string, segment string,
--   owner_id bigint, valid_from timestamp, valid_to timestamp
WITH edits AS (
    SELECT *, (account_name, region, segment, owner_id) AS crm
    FROM raw_account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
),
openings AS (
    SELECT * FROM edits
    QUALIFY crm IS DISTINCT FROM lag(crm) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT
    *,
    row_number() OVER history AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY account_id ORDER BY changed_at)
