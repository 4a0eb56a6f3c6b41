-- uses: estimated_usage, billable_usage
SELECT bill_month, utility_id, cohort, count(*) AS account_count, sum(usage_kwh) AS estimated_kwh,
    sum(actual) AS actual_kwh, sum(abs(usage_kwh - actual)) / sum(actual) AS weighted_error,
    median(abs(usage_kwh - actual) / actual) AS median_error
FROM estimated_usage
JOIN (
    SELECT bill_month, account_id, utility_id, round(sum(usage_kwh)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS actual
    FROM billable_usage
    GROUP BY ALL
) USING (bill_month, account_id)
WHERE usage_kwh IS NOT NULL AND actual > 0
GROUP BY ALL
