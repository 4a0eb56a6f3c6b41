-- uses: billable_usage
-- The values whose quantiles approx_usage_quantiles estimates.
SELECT bill_month, utility_id, service_class, list(usage_kwh ORDER BY usage_kwh) AS usage_kwh
FROM billable_usage
WHERE usage_kwh IS NOT NULL
GROUP BY ALL
