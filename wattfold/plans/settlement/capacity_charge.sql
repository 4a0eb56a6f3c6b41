-- uses: account_months
SELECT bill_month, account_id, peak_kw, capacity_fraction, capacity_per_kw,
    capacity_per_kw * peak_kw * capacity_fraction AS capacity_cost
FROM account_months
JOIN comparison_values USING (account_id, bill_month)
JOIN peaks USING (account_id, date_start, date_end)
LEFT JOIN utility_monthly_rates USING (utility_id, bill_month)
WHERE utility_id BETWEEN 1 AND 4
