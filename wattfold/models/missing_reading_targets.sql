-- uses: meter_reading_upsert
-- The rows of missing_reading_model without the prediction.
SELECT account_id, meter_id, reading_date, reading_hour, usage_kwh AS actual_kwh,
    avg(usage_kwh) FILTER (day(reading_date) <> 15)
        OVER (PARTITION BY account_id, meter_id, date_trunc('month', reading_date)) AS baseline_kwh
FROM meter_reading_upsert
WHERE reading_hour BETWEEN 1 AND 24
QUALIFY usage_kwh IS NULL OR day(reading_date) = 15
