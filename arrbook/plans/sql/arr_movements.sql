-- Each account-month's ARR change by kind.
-- uses: account_months
-- returns: metric_month string, account_id string, new_arr_usd double, expansion_arr_usd double,
--   contraction_arr_usd double, churn_arr_usd double, arr_usd double
WITH steps AS (
    SELECT *, coalesce(prior_arr_usd, 0) AS was, [sign(was), sign(arr_usd)] AS signs, arr_usd - was AS change
    FROM account_months
)
SELECT
    *,
    if(signs = [0, 1], change, 0) AS new_arr_usd,
    if(signs = [1, 1], greatest(change, 0), 0) AS expansion_arr_usd,
    if(signs = [1, 1], greatest(-change, 0), 0) AS contraction_arr_usd,
    if(signs = [1, 0], -change, 0) AS churn_arr_usd
FROM steps
