-- The end of each account's chain of parents, found one link at a time.
-- returns: account_id string, root_account_id string, link_depth int, reaches_loop boolean,
--   family_accounts bigint
WITH RECURSIVE walks(account_id, trail) AS (
    SELECT account_id, [account_id] FROM raw_accounts
    UNION ALL
    SELECT walks.account_id, list_append(trail, parent_account_id)
    FROM walks
    JOIN raw_account_links link ON link.account_id = trail[-1]
    WHERE NOT list_contains(trail, parent_account_id)
),
ends AS (
    SELECT
        longest.account_id,
        trail,
        parent_account_id IS NOT NULL AS reaches_loop,
        list_min(trail[coalesce(list_position(trail, parent_account_id), len(trail)):]) AS root_account_id
    FROM (SELECT account_id, arg_max(trail, len(trail)) AS trail FROM walks GROUP BY ALL) longest
    LEFT JOIN raw_account_links link ON link.account_id = trail[-1]
)
SELECT
    *,
    list_position(trail, root_account_id) - 1 AS link_depth,
    count(*) OVER (PARTITION BY root_account_id) AS family_accounts
FROM ends
