-- uses: active_accounts, billable_usage
SELECT bill_month, account_id, utility_id, metered_kwh, original_usage_kwh AS reported_kwh,
    metered_kwh - reported_kwh AS difference_kwh,
    CASE
        WHEN metered_kwh IS NULL THEN 'not_metered'
        WHEN reported_kwh IS NULL THEN 'not_reported'
        WHEN difference_kwh > 0.02 * abs(reported_kwh) THEN 'metered_more'
        WHEN difference_kwh < -0.02 * abs(reported_kwh) THEN 'metered_less'
        ELSE 'agrees'
    END AS finding
FROM active_accounts
LEFT JOIN (
    SELECT bill_month, account_id, round(sum(usage_kwh)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS metered_kwh
    FROM billable_usage
    GROUP BY ALL
)
    USING (bill_month, account_id)
LEFT JOIN comparison_values USING (bill_month, account_id)
