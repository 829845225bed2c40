-- Three consecutive monthly falls in active seats.
-- uses: account_months
-- returns: metric_month string, account_id string, seats_before bigint, active_seats bigint,
--   seats_lost bigint, arr_usd double, renewal_due_in_days int
SELECT
    *,
    list(active_seats) OVER last_four AS seats,
    first_value(active_seats) OVER last_four AS seats_before,
    first_value(active_seats) OVER last_four - active_seats AS seats_lost
FROM account_months
WHERE active_flag = 1 AND active_seats IS NOT NULL
WINDOW last_four AS (PARTITION BY account_id ORDER BY month_start RANGE INTERVAL 3 MONTH PRECEDING)
QUALIFY seats[1] > seats[2] AND seats[2] > seats[3] AND seats[3] > seats[4]
