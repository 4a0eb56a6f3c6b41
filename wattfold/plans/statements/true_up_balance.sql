-- uses: report_amounts
SELECT account_id,
    CASE
        WHEN count(DISTINCT report) = 2 THEN 'both'
        WHEN min(report) = 'initial_settlement' THEN 'initial_only'
        ELSE 'true_up_only'
    END AS presence,
    coalesce(sum(amount) FILTER (report = 'initial_settlement'), 0) AS initial_amount,
    coalesce(sum(amount) FILTER (report = 'true_up_settlement'), 0) AS true_up_amount,
    round((true_up_amount - initial_amount)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS balance_due
FROM report_amounts
WHERE bill_month = DATE '2014-05-01' AND report <> 'utility_cost'
GROUP BY account_id
