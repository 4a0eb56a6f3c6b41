-- uses: billable_usage
SELECT DISTINCT bill_month, account_id, utility_id, zone_id, voltage_level, reading_date, reading_hour, usage_kwh,
    usage_kwh * coalesce(special_loss_factor, 1) AS special_kwh,
    adjustment_factor, adjustment_factor * special_kwh AS adjusted_kwh
FROM billable_usage
LEFT JOIN account_factors USING (account_id, bill_month)
JOIN loss_factors USING (utility_id, voltage_level, bill_month)
WHERE factor_kind = 'standard'
