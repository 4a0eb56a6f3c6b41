-- uses: report_amounts
SELECT report, bill_month, r.zone_id, account_id, account_name, agency_code,
    CASE WHEN report = 'true_up_settlement' THEN coalesce(amount, 0) ELSE amount END AS amount
FROM report_amounts r
JOIN accounts USING (account_id)
WHERE bill_month IN (SELECT bill_month FROM market_bills)
