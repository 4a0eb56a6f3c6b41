-- uses: meter_series
SELECT account_id, meter_id, min(moment)::DATE AS start_date, hour(min(moment))::INT + 1 AS start_hour,
    max(moment)::DATE AS end_date, hour(max(moment))::INT + 1 AS end_hour, count(*)::INT AS run_hours, usage_kwh
FROM (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY account_id, meter_id, usage_kwh ORDER BY moment)) AS run
    FROM meter_series
    WHERE usage_kwh <> 0
)
GROUP BY account_id, meter_id, usage_kwh, run
HAVING count(*) >= 6
