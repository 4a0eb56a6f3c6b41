-- uses: estimated_usage, energy_lines
SELECT bill_month, account_id, zone_id, usage_kwh,
    sum(usage_kwh) OVER (PARTITION BY bill_month, zone_id) AS zone_usage_kwh,
    round((usage_kwh / nullif(zone_usage_kwh, 0))::TEXT::DECIMAL(38, 22), 8)::DOUBLE AS zone_share,
    zone_energy_bill * zone_share AS energy_cost
FROM estimated_usage
JOIN energy_lines USING (bill_month, zone_id)
WHERE bill_type = 'I'
