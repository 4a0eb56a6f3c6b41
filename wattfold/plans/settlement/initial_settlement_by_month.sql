-- uses: estimated_usage, prorated_capacity, energy_lines, pool_lines
WITH shares AS (
    SELECT *, sum(usage_kwh) OVER (PARTITION BY bill_month, zone_id) AS zone_usage_kwh,
        round((usage_kwh / nullif(zone_usage_kwh, 0))::TEXT::DECIMAL(38, 22), 8)::DOUBLE AS zone_share,
        sum(usage_kwh) OVER (PARTITION BY bill_month) AS total_usage_kwh,
        usage_kwh / nullif(total_usage_kwh, 0) AS usage_share
    FROM estimated_usage
    JOIN (SELECT DISTINCT * EXCLUDE (peak_kw) FROM prorated_capacity) USING (bill_month, account_id)
    JOIN energy_lines USING (bill_month, zone_id)
    WHERE bill_type = 'I'
)
SELECT bill_month, iso_zone, utility_id, account_name, agency_code, account_id, zone_id, usage_kwh, cohort,
    capacity_kw, capacity_fraction, capacity_group, zone_energy_bill, zone_usage_kwh, zone_share,
    total_usage_kwh, usage_share, ancillary_pool, adjustment_pool, capacity_pool_1, capacity_pool_2,
    if(capacity_group = 1, capacity_pool_1, capacity_pool_2) AS capacity_pool,
    usage_share * ancillary_pool AS ancillary_cost,
    capacity_kw / nullif(sum(capacity_kw) OVER (PARTITION BY bill_month, capacity_group), 0) AS capacity_share,
    usage_share * coalesce(adjustment_pool, 0) AS adjustment_cost,
    zone_energy_bill * zone_share + ancillary_cost + usage_share * adjustment_pool + capacity_pool * capacity_share
        AS initial_settlement
FROM shares
JOIN zones USING (zone_id)
JOIN (SELECT account_id, utility_id, account_name FROM accounts) USING (account_id)
LEFT JOIN pool_lines USING (bill_month, bill_type)
