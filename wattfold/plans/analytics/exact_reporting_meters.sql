-- The counts that approx_reporting_meters estimates.
SELECT ['day', 'zone', NULL, 'month'][grouping(zone_id, reading_date) + 1] AS total_level,
    bill_month, zone_id, reading_date, count(*) AS reading_count, count(DISTINCT meter_id) AS meter_count
FROM (SELECT *, date_trunc('month', reading_date)::DATE AS bill_month FROM meter_readings)
JOIN accounts USING (account_id)
WHERE usage_kwh IS NOT NULL
GROUP BY bill_month, ROLLUP (zone_id, reading_date)
