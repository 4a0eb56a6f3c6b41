-- uses: billable_usage
WITH prices AS (
    SELECT *, date_trunc('month', reading_date)::DATE AS bill_month,
        day(reading_date) * 2 ** 33 + reading_hour AS moment
    FROM day_ahead_prices
    WHERE price_per_mwh IS NOT NULL
), unpriced AS (
    SELECT *, day(reading_date) * 2 ** 33 + reading_hour AS moment
    FROM billable_usage
    ANTI JOIN prices USING (zone_id, reading_date, reading_hour)
    WHERE utility_id IN (2, 3, 4) AND usage_kwh IS NOT NULL AND zone_id IS NOT NULL
)
SELECT bill_month, account_id, count(*) AS reading_count, sum(usage_kwh) AS unpriced_kwh,
    count(price_per_mwh) AS carried_count, sum(usage_kwh * price_per_mwh / 1000) AS carried_cost
FROM unpriced
ASOF LEFT JOIN prices USING (zone_id, bill_month, moment)
GROUP BY ALL
