-- The place and key of every row of the six answers.
-- uses: best_cohorts, region_exposure, efficient_channels, accounts_to_review, segment_exposure,
--   renewal_interventions
-- returns: question_name string, list_position int, row_key string
WITH answers(question_name, list_position, parts) AS (
    SELECT 'best_cohorts', list_position, [cohort_month] FROM best_cohorts
    UNION ALL SELECT 'region_exposure', list_position, [region] FROM region_exposure
    UNION ALL
    SELECT 'efficient_channels', list_position, [cohort_month, region, acquisition_channel]
    FROM efficient_channels
    UNION ALL SELECT 'accounts_to_review', list_position, [account_id] FROM accounts_to_review
    UNION ALL SELECT 'segment_exposure', list_position, [segment] FROM segment_exposure
    UNION ALL
    SELECT 'renewal_interventions', list_position, [region, segment, renewal_window]
    FROM renewal_interventions
)
SELECT *, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS row_key FROM answers
