-- uses: account_months
SELECT bill_month, account_id, agency_code, zone_id, go_live_date, cancel_date,
    if(go_live_date < bill_month - INTERVAL 11 MONTH, 'Prior', 'Current Year Only') AS cohort
FROM account_months
WHERE billed
