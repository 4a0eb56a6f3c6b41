-- uses: hourly_loads
SELECT bill_month, utility_id, service_class, day_type, reading_hour, count(*) AS load_count, avg(kwh) AS mean_kwh,
    sum(kwh) / nullif(sum(sum(kwh)) OVER (PARTITION BY bill_month, utility_id, service_class, day_type), 0)
        AS hour_share
FROM (SELECT *, if(isodow(reading_date) > 5, 'weekend', 'weekday') AS day_type FROM hourly_loads)
WHERE reading_hour BETWEEN 1 AND 24
GROUP BY bill_month, utility_id, service_class, day_type, reading_hour
