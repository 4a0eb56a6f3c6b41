SELECT account_id, meter_id, reading_date, reading_hour, usage_kwh, received_at
FROM meter_readings
QUALIFY row_number() OVER (
    PARTITION BY account_id, meter_id, reading_date, reading_hour
    ORDER BY received_at DESC, usage_kwh DESC NULLS LAST
) = 1
