SELECT bill_month, account_id, peak_date, peak_hour, peak_kw, date_start, date_end, import_id,
    if(utility_id >= first_of_group_2, 2, 1) AS capacity_group, rate * peak_kw AS cost, zone_id, account_name
FROM (
    VALUES (DATE '2014-04-01', DATE '2013-05-01', DATE '2014-04-30', 1::DOUBLE, 4),
        (DATE '2014-05-01', DATE '2014-05-01', DATE '2015-04-30', 4.75::DOUBLE, 3)
) AS calls (bill_month, date_start, date_end, rate, first_of_group_2)
JOIN peaks USING (date_start, date_end)
JOIN accounts USING (account_id)
WHERE utility_id BETWEEN 1 AND 4
    AND go_live_date <= last_day(bill_month) AND coalesce(cancel_date, bill_month) >= bill_month
