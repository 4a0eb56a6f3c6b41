-- uses: meter_reading_upsert
SELECT account_id, meter_id, reading_date, reading_hour, usage_kwh,
    quantile_disc(usage_kwh, 0.5) OVER (PARTITION BY account_id, meter_id, date_trunc('month', reading_date))
        AS median_kwh
FROM meter_reading_upsert
WHERE usage_kwh > 0
QUALIFY usage_kwh > 8 * median_kwh
