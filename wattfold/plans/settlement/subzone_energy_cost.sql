-- uses: settled_usage
SELECT bill_month, account_id, zone_id, subzone_id, reading_date, reading_hour, settled_kwh, price_per_mwh,
    round((settled_kwh * price_per_mwh)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS hour_cost
FROM settled_usage
JOIN subzone_prices USING (utility_id, zone_id, reading_date, reading_hour)
WHERE subzone_description ILIKE 'NYISO%'
