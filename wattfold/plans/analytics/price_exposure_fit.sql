-- uses: hourly_loads
SELECT account_id, count(*) AS hour_count, regr_slope(load, price_per_mwh) AS slope,
    regr_intercept(load, price_per_mwh) AS intercept, corr(load, price_per_mwh) ** 2 AS r_squared
FROM (SELECT *, round(kwh::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS load FROM hourly_loads)
JOIN day_ahead_prices USING (zone_id, reading_date, reading_hour)
WHERE price_per_mwh IS NOT NULL
GROUP BY account_id
HAVING count(DISTINCT load) > 1 AND count(DISTINCT price_per_mwh) > 1
