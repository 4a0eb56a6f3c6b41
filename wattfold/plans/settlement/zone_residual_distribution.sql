-- uses: account_usage_summary, energy_lines
SELECT bill_month, account_id, zone_id, usage_mwh, energy_cost,
    sum(usage_mwh) OVER in_zone AS zone_usage_mwh, sum(energy_cost) OVER in_zone AS zone_energy_cost,
    (zone_energy_bill - zone_energy_cost) * usage_mwh / nullif(zone_usage_mwh, 0) AS residual_cost
FROM account_usage_summary
JOIN energy_lines USING (bill_month, zone_id)
WHERE bill_type = '4Month'
WINDOW in_zone AS (PARTITION BY bill_month, zone_id)
