-- uses: active_accounts, billable_usage, estimated_usage
-- The rows of usage_estimate_model without the prediction.
SELECT account_id, actual_kwh, usage_kwh AS baseline_kwh
FROM active_accounts
LEFT JOIN (SELECT bill_month, account_id, sum(usage_kwh) AS actual_kwh FROM billable_usage GROUP BY ALL)
    USING (bill_month, account_id)
LEFT JOIN estimated_usage USING (bill_month, account_id)
WHERE bill_month = DATE '2014-05-01'
