-- uses: billable_usage
SELECT bill_month, account_id, usage_kwh,
    merchant_per_kwh + supply_adjustment_per_kwh + ancillary_per_kwh AS adder_per_kwh,
    usage_kwh * adder_per_kwh AS adder_cost
FROM (SELECT bill_month, account_id, utility_id, sum(usage_kwh) AS usage_kwh FROM billable_usage GROUP BY ALL)
LEFT JOIN utility_monthly_rates USING (utility_id, bill_month)
WHERE utility_id IN (2, 3, 4)
