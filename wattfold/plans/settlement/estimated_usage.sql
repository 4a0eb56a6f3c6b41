-- uses: account_cohorts
SELECT c.bill_month, c.account_id, agency_code, zone_id, cohort, sum(usage_kwh) AS usage_kwh
FROM account_cohorts c
JOIN meter_readings r
    ON r.account_id = c.account_id AND date_trunc('month', reading_date) = c.bill_month - INTERVAL 1 YEAR
WHERE cohort = 'Prior'
GROUP BY ALL
UNION ALL
SELECT c.bill_month, c.account_id, agency_code, zone_id, cohort, original_usage_kwh
FROM account_cohorts c
JOIN comparison_values v ON v.account_id = c.account_id AND v.bill_month = c.bill_month - INTERVAL 1 YEAR
WHERE cohort <> 'Prior'
