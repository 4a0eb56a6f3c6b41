-- uses: hourly_loads
WITH days AS (
    SELECT account_id, reading_date, sum(kwh) AS usage_kwh FROM hourly_loads GROUP BY ALL
)
SELECT d.account_id, d.reading_date, d.usage_kwh, count(*)::INT AS week_days, avg(w.usage_kwh) AS week_mean_kwh,
    p.usage_kwh AS prior_year_kwh
FROM days d
JOIN days w ON w.account_id = d.account_id AND w.reading_date BETWEEN d.reading_date - 6 AND d.reading_date
LEFT JOIN days p ON p.account_id = d.account_id AND p.reading_date = d.reading_date - 364
GROUP BY ALL
