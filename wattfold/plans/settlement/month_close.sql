-- uses: report_amounts
SELECT report, zone_id, count(*) AS row_count, count(DISTINCT account_id) AS account_count,
    coalesce(sum(amount), 0) AS amount
FROM report_amounts
WHERE bill_month = DATE '2014-05-01'
GROUP BY report, zone_id
