-- uses: hourly_loads
SELECT bill_month, account_id, count(*) AS hour_count, sum(load) AS usage_kwh, max(load) AS peak_kwh,
    first(reading_date ORDER BY load DESC, reading_date, reading_hour) AS peak_date,
    first(reading_hour ORDER BY load DESC, reading_date, reading_hour) AS peak_hour,
    if(peak_kwh > 0, usage_kwh / (peak_kwh * 24 * day(last_day(bill_month))), NULL) AS load_factor
FROM (SELECT *, round(kwh::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS load FROM hourly_loads)
WHERE reading_hour BETWEEN 1 AND 24
GROUP BY bill_month, account_id
