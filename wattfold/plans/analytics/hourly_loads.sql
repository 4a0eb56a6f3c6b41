-- uses: billable_usage
SELECT bill_month, account_id, utility_id, zone_id, service_class, reading_date, reading_hour, sum(usage_kwh) AS kwh
FROM billable_usage
WHERE usage_kwh IS NOT NULL
GROUP BY ALL
