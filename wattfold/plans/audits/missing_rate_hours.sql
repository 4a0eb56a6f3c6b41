-- uses: billable_usage, zone_ufe
WITH measured AS (
    SELECT * FROM billable_usage WHERE usage_kwh IS NOT NULL AND utility_id BETWEEN 1 AND 4
), gaps AS (
    SELECT 'tariff' AS missing, m.*
    FROM measured m
    ANTI JOIN (SELECT * FROM utility_hourly_rates WHERE rate_per_mwh IS NOT NULL)
        USING (utility_id, zone_id, voltage_level, service_class, reading_date, reading_hour)
    WHERE utility_id = 1
    UNION ALL
    SELECT 'merchant_terms', m.*
    FROM measured m
    SEMI JOIN (SELECT * FROM utility_hourly_rates WHERE cost_factor IS NULL OR fee_per_kwh IS NULL)
        USING (utility_id, zone_id, voltage_level, service_class, reading_date, reading_hour)
    WHERE utility_id = 1
    UNION ALL
    SELECT 'day_ahead_price', m.*
    FROM measured m
    ANTI JOIN (SELECT * FROM day_ahead_prices WHERE price_per_mwh IS NOT NULL)
        USING (zone_id, reading_date, reading_hour)
    WHERE utility_id <> 1
    UNION ALL
    SELECT 'subzone_price', m.*
    FROM measured m
    ANTI JOIN (SELECT * FROM subzone_prices WHERE price_per_mwh IS NOT NULL AND subzone_description ILIKE 'NYISO%')
        USING (utility_id, zone_id, reading_date, reading_hour)
    UNION ALL
    SELECT 'ufe', m.*
    FROM measured m
    ANTI JOIN zone_ufe USING (utility_id, zone_id, reading_date, reading_hour)
    WHERE utility_id <> 1
)
SELECT missing, utility_id, zone_id, reading_date, reading_hour, count(*) AS reading_count, sum(usage_kwh) AS usage_kwh
FROM gaps
GROUP BY ALL
