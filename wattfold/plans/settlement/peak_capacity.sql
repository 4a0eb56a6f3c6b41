SELECT account_id, peak_date, peak_hour, peak_kw, date_start, date_end, import_id,
    CASE WHEN a.utility_id IN (1, 2) THEN 1 WHEN a.utility_id IN (3, 4) THEN 2 END AS capacity_group,
    peak_kw * capacity_per_kw AS cost, zone_id
FROM accounts a
JOIN peaks USING (account_id)
LEFT JOIN utility_monthly_rates r ON r.utility_id = a.utility_id AND bill_month = DATE '2014-05-01'
WHERE a.utility_id IS NOT NULL
    AND go_live_date < DATE '2014-06-01' AND (cancel_date IS NULL OR cancel_date >= DATE '2014-05-01')
    AND date_start = DATE '2014-05-01' AND date_end = DATE '2015-04-30'
