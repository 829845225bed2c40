-- The place and key of every exported record.
-- uses: mart_rows
-- returns: mart_name string, record_no bigint, row_key string
SELECT
    mart_name,
    row_number() OVER (
        PARTITION BY mart_name
        ORDER BY risk_score DESC, if(mart_name = 'at_risk_accounts', control, NULL) DESC,
            parts[1], parts[2] NULLS FIRST, parts[3] NULLS FIRST, parts[4]
    ) AS record_no,
    array_to_string([coalesce(part, '') FOR part IN parts], '|') AS row_key
FROM mart_rows
