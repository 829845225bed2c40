-- Activated accounts per campaign with an early row.
-- uses: signups
-- returns: cohort_month string, region string, acquisition_channel string, activated_accounts bigint
SELECT cohort_month, region, acquisition_channel, count(*) FILTER (is_activated) AS activated_accounts
FROM signups
WHERE account_id IN (SELECT account_id FROM account_months WHERE months_since_signup <= 2)
GROUP BY ALL
