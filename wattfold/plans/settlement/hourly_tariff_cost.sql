-- uses: billable_usage
SELECT bill_month, account_id, reading_date, reading_hour, usage_kwh, rate_per_mwh,
    usage_kwh * rate_per_mwh / 1000 AS base_cost,
    base_cost * cost_factor + usage_kwh * fee_per_kwh + base_cost AS tariff_cost
FROM billable_usage
JOIN utility_hourly_rates USING (utility_id, zone_id, voltage_level, service_class, reading_date, reading_hour)
WHERE utility_id = 1
