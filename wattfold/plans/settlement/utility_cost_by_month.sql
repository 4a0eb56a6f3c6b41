-- uses: utility_cost_lines
SELECT bill_month, iso_zone, zone_id, account_id, account_name, subtotal * (1 + coalesce(surcharge, 0)) AS cost
FROM (SELECT bill_month, account_id, sum(amount) AS subtotal FROM utility_cost_lines GROUP BY ALL)
JOIN accounts USING (account_id)
JOIN zones USING (zone_id)
LEFT JOIN account_factors USING (account_id, bill_month)
