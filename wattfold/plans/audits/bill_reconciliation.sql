-- uses: initial_settlement, true_up_settlement, energy_lines, pool_lines
WITH charged AS (
    SELECT 'I' AS bill_type, zone_id, capacity_group, zone_energy_bill * zone_share AS energy,
        ancillary_cost, adjustment_cost, capacity_pool * capacity_share AS capacity_cost
    FROM initial_settlement
    UNION ALL
    SELECT '4Month', zone_id, capacity_group, list_sum([energy_cost, residual_cost]),
        ancillary_cost, adjustment_cost, capacity_cost
    FROM true_up_settlement
), compared AS (
    SELECT bill_month, bill_type, 'energy' AS charge, zone_id, zone_energy_bill AS amount, passed_on
    FROM energy_lines
    LEFT JOIN (SELECT bill_type, zone_id, sum(energy) AS passed_on FROM charged GROUP BY ALL) USING (bill_type, zone_id)
    UNION ALL
    SELECT bill_month, bill_type, unnest(['ancillary', 'adjustment', 'capacity_1', 'capacity_2']), NULL,
        unnest([ancillary_pool, adjustment_pool, capacity_pool_1, capacity_pool_2]), unnest(passed_on)
    FROM pool_lines
    LEFT JOIN (
        SELECT bill_type, [
            sum(ancillary_cost), sum(adjustment_cost),
            sum(capacity_cost) FILTER (capacity_group = 1), sum(capacity_cost) FILTER (capacity_group = 2)
        ] AS passed_on
        FROM charged
        GROUP BY bill_type
    ) USING (bill_type)
)
SELECT bill_type, charge, zone_id, coalesce(amount, 0) AS billed, coalesce(passed_on, 0) AS allocated,
    round((billed - allocated)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS unallocated
FROM compared
WHERE bill_month = DATE '2014-05-01'
