-- uses: loss_adjusted_usage
SELECT bill_month, account_id, zone_id, sum(price_per_mwh * adjusted_kwh) / 1000 AS energy_cost
FROM loss_adjusted_usage
JOIN day_ahead_prices USING (zone_id, reading_date, reading_hour)
JOIN loss_factors USING (utility_id, voltage_level, bill_month)
WHERE factor_kind = 'voltage' AND utility_id IN (2, 3, 4)
GROUP BY ALL
