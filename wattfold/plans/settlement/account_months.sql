-- Every account in every month that is billed or compared and in which it is active.
SELECT *, active_days / days_in_month AS capacity_fraction,
    CASE
        WHEN utility_id IN (1, 2) OR (utility_id = 3 AND bill_month < DATE '2014-05-01') THEN 1
        WHEN utility_id IN (3, 4) THEN 2
    END AS capacity_group,
    make_date(year(bill_month - INTERVAL 4 MONTH), 5, 1) AS date_start,
    make_date(year(bill_month - INTERVAL 4 MONTH) + 1, 4, 30) AS date_end,
    bill_month IN (SELECT bill_month FROM market_bills) AS billed
FROM (
    SELECT bill_month, accounts.*,
        greatest(least(cancel_date, last_day(bill_month)) - greatest(go_live_date, bill_month) + 1, 0)::INT
            AS active_days,
        day(last_day(bill_month))::INT AS days_in_month
    FROM accounts
    JOIN (SELECT bill_month FROM market_bills UNION SELECT bill_month FROM comparison_values)
        ON go_live_date <= last_day(bill_month) AND coalesce(cancel_date, bill_month) >= bill_month
)
