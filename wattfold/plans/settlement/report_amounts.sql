-- uses: initial_settlement_by_month, true_up_settlement_by_month, utility_cost_by_month
SELECT 'initial_settlement' AS report, bill_month, zone_id, account_id, initial_settlement AS amount
FROM initial_settlement_by_month
UNION ALL
SELECT 'true_up_settlement', bill_month, zone_id, account_id,
    list_sum([energy_cost, residual_cost, ancillary_cost, adjustment_cost, capacity_cost])
FROM true_up_settlement_by_month
UNION ALL
SELECT 'utility_cost', bill_month, zone_id, account_id, cost
FROM utility_cost_by_month
