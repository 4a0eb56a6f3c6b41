-- uses: loss_adjusted_usage, zone_hourly_usage
SELECT bill_month, account_id, utility_id, zone_id, reading_date, reading_hour, adjusted_kwh,
    adjusted_kwh * (1 + ufe_rate) AS settled_kwh
FROM loss_adjusted_usage
LEFT JOIN utility_monthly_rates USING (utility_id, bill_month)
WHERE utility_id = 1
UNION ALL
SELECT bill_month, account_id, utility_id, zone_id, reading_date, reading_hour, adjusted_kwh,
    adjusted_kwh + adjusted_kwh / nullif(zone_total_kwh, 0) * ufe_mwh * 1000
FROM loss_adjusted_usage
JOIN zone_hourly_usage USING (utility_id, zone_id, reading_date, reading_hour)
