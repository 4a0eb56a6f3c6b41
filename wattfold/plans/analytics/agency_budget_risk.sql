-- uses: billable_usage
WITH dates AS (
    SELECT reading_date, row_number() OVER (ORDER BY reading_date) - 1 AS number, count(*) OVER () AS total
    FROM (SELECT DISTINCT reading_date FROM day_ahead_prices)
), loads AS (
    SELECT agency_code, b.zone_id, reading_hour, day(reading_date) AS day_of_month, usual, sum(usage_kwh) AS kwh
    FROM billable_usage b
    JOIN (SELECT zone_id, reading_hour, avg(price_per_mwh) AS usual FROM day_ahead_prices GROUP BY ALL)
        USING (zone_id, reading_hour)
    JOIN (SELECT account_id, agency_code FROM accounts) USING (account_id)
    WHERE bill_month = DATE '2014-05-01' AND usage_kwh IS NOT NULL AND usual IS NOT NULL
    GROUP BY ALL
), agencies AS (
    SELECT agency_code, scenario.number, sum(kwh) AS kwh, sum(kwh * coalesce(price_per_mwh, usual)) / 1000 AS cost
    FROM loads
    CROSS JOIN dates scenario
    JOIN dates ON dates.number = (scenario.number + day_of_month - 1) % scenario.total
    LEFT JOIN day_ahead_prices p
        ON p.zone_id = loads.zone_id AND p.reading_hour = loads.reading_hour AND p.reading_date = dates.reading_date
    GROUP BY ALL
)
SELECT total_level, agency_code, max(kwh) AS usage_kwh, avg(cost) AS mean_cost,
    list(cost ORDER BY cost)[ceil(95 * count(*) / 100)::INT] AS cost_p95, max(cost) AS worst_cost
FROM (
    SELECT 'agency' AS total_level, agency_code, kwh, cost FROM agencies
    UNION ALL
    SELECT 'all', NULL, sum(kwh), sum(cost) FROM agencies GROUP BY number
)
GROUP BY total_level, agency_code
