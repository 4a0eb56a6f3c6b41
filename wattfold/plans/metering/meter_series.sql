-- uses: meter_reading_upsert
SELECT account_id, meter_id, reading_date + to_hours(reading_hour - 1) AS moment, usage_kwh
FROM meter_reading_upsert
WHERE usage_kwh IS NOT NULL AND reading_hour BETWEEN 1 AND 24
