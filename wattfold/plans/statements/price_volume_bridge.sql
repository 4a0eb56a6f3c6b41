-- uses: account_usage_summary
SELECT n.bill_month, n.account_id, n.usage_mwh, n.energy_cost,
    p.usage_mwh AS prior_usage_mwh, p.energy_cost AS prior_energy_cost,
    (n.usage_mwh - p.usage_mwh) * p.energy_cost / p.usage_mwh AS volume_effect,
    n.energy_cost - n.usage_mwh * p.energy_cost / p.usage_mwh AS price_effect
FROM account_usage_summary n
JOIN account_usage_summary p ON p.account_id = n.account_id AND p.bill_month = n.bill_month - INTERVAL 1 YEAR
WHERE n.usage_mwh > 0 AND p.usage_mwh > 0 AND n.energy_cost IS NOT NULL AND p.energy_cost IS NOT NULL
