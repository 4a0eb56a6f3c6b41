-- uses: subzone_energy_cost
SELECT bill_month, account_id, zone_id, account_name,
    round((kwh / 1000)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS usage_mwh,
    round((kwh / nullif(sum(kwh) OVER (PARTITION BY bill_month), 0))::TEXT::DECIMAL(38, 22), 8)::DOUBLE AS usage_share,
    energy_cost
FROM (
    SELECT bill_month, account_id, sum(settled_kwh) AS kwh, sum(hour_cost) / 1000 AS energy_cost
    FROM subzone_energy_cost
    GROUP BY ALL
)
JOIN accounts USING (account_id)
