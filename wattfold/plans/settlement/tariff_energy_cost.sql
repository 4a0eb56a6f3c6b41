-- uses: hourly_tariff_cost
SELECT bill_month, account_id, zone_id, cost * coalesce(special_loss_factor, 1) AS energy_cost
FROM (SELECT bill_month, account_id, sum(tariff_cost) AS cost FROM hourly_tariff_cost GROUP BY ALL)
JOIN accounts USING (account_id)
LEFT JOIN account_factors USING (account_id, bill_month)
