-- uses: meter_series
WITH spans AS (
    SELECT *, date_diff('hour', moment, lead(moment) OVER meter) AS hours, lead(usage_kwh) OVER meter AS next_kwh
    FROM meter_series
    WINDOW meter AS (PARTITION BY account_id, meter_id ORDER BY moment)
), filled AS (
    SELECT account_id, meter_id, moment, usage_kwh, false AS estimated FROM meter_series
    UNION ALL
    SELECT account_id, meter_id, moment + to_hours(n), usage_kwh + (next_kwh - usage_kwh) * n / hours, true
    FROM (SELECT *, unnest(range(1, hours)) AS n FROM spans WHERE hours IN (2, 3))
)
SELECT account_id, meter_id, moment::DATE AS reading_date, hour(moment)::INT + 1 AS reading_hour, usage_kwh, estimated
FROM filled
