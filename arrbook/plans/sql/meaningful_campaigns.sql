-- Campaigns with two signups, or with one if none has two.
-- uses: channel_efficiency
SELECT *
FROM channel_efficiency
WHERE new_accounts >= (SELECT if(max(new_accounts) >= 2, 2, 1) FROM channel_efficiency)
