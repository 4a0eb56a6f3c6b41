-- uses: account_usage_summary, usage_pool_allocation, prorated_capacity, energy_lines, pool_lines
WITH members AS (
    SELECT *, sum(usage_mwh) OVER in_zone AS zone_usage_mwh, sum(energy_cost) OVER in_zone AS zone_energy_cost,
        capacity_kw / nullif(sum(capacity_kw) OVER (PARTITION BY bill_month, capacity_group), 0) AS capacity_share
    FROM account_usage_summary
    JOIN (SELECT * EXCLUDE (usage_share) FROM usage_pool_allocation) USING (bill_month, account_id)
    JOIN prorated_capacity USING (bill_month, account_id)
    JOIN comparison_values USING (bill_month, account_id)
    JOIN energy_lines USING (bill_month, zone_id)
    WHERE bill_type = '4Month'
    WINDOW in_zone AS (PARTITION BY bill_month, zone_id)
)
SELECT bill_month, zone_id, account_name, account_id, usage_mwh, usage_share, energy_cost, capacity_kw,
    ancillary_cost, adjustment_cost, initial_adjustment_cost,
    capacity_share * if(capacity_group = 1, capacity_pool_1, capacity_pool_2) AS capacity_cost,
    zone_usage_mwh, zone_energy_cost, initial_energy_cost, zone_energy_bill, capacity_group, capacity_share,
    (zone_energy_bill - zone_energy_cost) * usage_mwh / nullif(zone_usage_mwh, 0) AS residual_cost
FROM members
LEFT JOIN pool_lines USING (bill_month, bill_type)
