-- uses: report_amounts
SELECT bill_month, account_id,
    sum(amount) FILTER (report = 'initial_settlement') AS initial_amount,
    sum(amount) FILTER (report = 'true_up_settlement') AS true_up_amount,
    sum(amount) FILTER (report = 'utility_cost') AS utility_amount
FROM report_amounts
WHERE bill_month IN (SELECT bill_month FROM market_bills)
GROUP BY ALL
