-- uses: report_amounts
SELECT report, bill_month, account_id, round(sum(coalesce(amount, 0)), 2) AS balance
FROM report_amounts
WHERE bill_month IN (SELECT bill_month FROM market_bills)
GROUP BY ALL
HAVING balance <> 0
