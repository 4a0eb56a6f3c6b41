-- uses: tariff_energy_cost, day_ahead_energy_cost, volumetric_adders, capacity_charge
SELECT bill_month, account_id, 'energy' AS component, energy_cost AS amount FROM tariff_energy_cost
UNION ALL SELECT bill_month, account_id, 'energy', energy_cost FROM day_ahead_energy_cost
UNION ALL SELECT bill_month, account_id, 'adder', adder_cost FROM volumetric_adders
UNION ALL SELECT bill_month, account_id, 'capacity', capacity_cost FROM capacity_charge
