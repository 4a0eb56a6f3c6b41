-- uses: account_months
SELECT DISTINCT bill_month, account_id, peak_kw, capacity_group, capacity_fraction,
    peak_kw * capacity_fraction AS capacity_kw
FROM account_months
JOIN peaks USING (account_id, date_start, date_end)
WHERE billed AND utility_id BETWEEN 1 AND 4
