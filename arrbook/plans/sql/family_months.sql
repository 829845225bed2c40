-- Each family's summed ARR per month.
-- uses: account_months, account_family_roots
SELECT root_account_id AS account_id, metric_month, sum(arr_usd) AS arr_usd
FROM account_months
JOIN account_family_roots USING (account_id)
GROUP BY ALL
