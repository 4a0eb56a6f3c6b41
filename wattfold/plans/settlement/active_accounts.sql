-- uses: account_months
SELECT bill_month, account_id, utility_id, zone_id, active_days, days_in_month, capacity_fraction
FROM account_months
WHERE billed
