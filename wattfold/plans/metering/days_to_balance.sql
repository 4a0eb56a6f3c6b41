-- uses: billable_usage
-- The days that balanced_daily_usage starts from, each with its account's monthly target.
SELECT bill_month, account_id, zone_id, reading_date,
    round(sum(usage_kwh)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS metered_kwh,
    original_usage_kwh AS target
FROM billable_usage JOIN comparison_values USING (bill_month, account_id)
WHERE zone_id IS NOT NULL AND original_usage_kwh > 0
GROUP BY ALL HAVING metered_kwh > 0
