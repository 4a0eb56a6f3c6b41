SELECT utility_id, zone_id, reading_date, reading_hour, sum(ufe_mwh) AS ufe_mwh
FROM subzone_prices
WHERE ufe_mwh IS NOT NULL
GROUP BY ALL
