-- uses: billable_usage
SELECT bill_month, account_id, kwh AS usage_kwh, cost / kwh AS weighted_price, zone_mean_price,
    weighted_price / nullif(zone_mean_price, 0) AS shape_ratio
FROM (
    SELECT bill_month, account_id, zone_id, sum(usage_kwh) AS kwh, sum(usage_kwh * price_per_mwh) AS cost
    FROM billable_usage
    JOIN day_ahead_prices USING (zone_id, reading_date, reading_hour)
    WHERE usage_kwh > 0 AND price_per_mwh IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT date_trunc('month', reading_date)::DATE AS bill_month, zone_id, avg(price_per_mwh) AS zone_mean_price
    FROM day_ahead_prices
    GROUP BY ALL
) USING (bill_month, zone_id)
