SELECT date_trunc('month', reading_date)::DATE AS bill_month, account_id, meter_id,
    utility_id, zone_id, voltage_level, service_class, reading_date, reading_hour, usage_kwh
FROM meter_readings
JOIN accounts USING (account_id)
WHERE reading_date >= go_live_date AND (cancel_date IS NULL OR reading_date <= last_day(cancel_date))
