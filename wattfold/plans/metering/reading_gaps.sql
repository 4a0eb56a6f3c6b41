-- uses: meter_series
SELECT account_id, meter_id, opens::DATE AS start_date, hour(opens)::INT + 1 AS start_hour,
    closes::DATE AS end_date, hour(closes)::INT + 1 AS end_hour,
    date_diff('hour', opens, closes)::INT + 1 AS missing_hours
FROM (
    SELECT account_id, meter_id, moment - INTERVAL 1 HOUR AS closes,
        lag(moment) OVER (PARTITION BY account_id, meter_id, date_trunc('month', moment) ORDER BY moment)
            + INTERVAL 1 HOUR AS opens
    FROM meter_series
)
WHERE opens <= closes
