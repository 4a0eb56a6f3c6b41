-- uses: utility_cost_lines, hourly_tariff_cost
WITH components AS (
    SELECT bill_month, account_id, sum(amount) AS subtotal,
        sum(amount) FILTER (component = 'energy') AS energy_cost,
        sum(amount) FILTER (component = 'adder') AS adder_cost,
        sum(amount) FILTER (component = 'capacity') AS capacity_cost
    FROM utility_cost_lines
    GROUP BY ALL
), omitted AS (
    SELECT bill_month, account_id, sum(usage_kwh * supply_adjustment_per_kwh) AS omitted_supply_cost
    FROM hourly_tariff_cost
    JOIN utility_monthly_rates USING (bill_month)
    WHERE utility_id = 1
    GROUP BY ALL
)
SELECT bill_month, account_id, energy_cost, adder_cost, capacity_cost,
    subtotal * coalesce(surcharge, 0) AS surcharge_cost, subtotal + surcharge_cost AS total_cost, omitted_supply_cost
FROM components
LEFT JOIN account_factors USING (bill_month, account_id)
LEFT JOIN omitted USING (bill_month, account_id)
