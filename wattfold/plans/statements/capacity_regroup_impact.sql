-- uses: prorated_capacity, pool_lines
SELECT account_id, utility_id, capacity_kw,
    if(utility_id <= 2, capacity_pool_1, capacity_pool_2) * capacity_kw
        / nullif(sum(capacity_kw) OVER (PARTITION BY utility_id <= 2), 0) AS current_cost,
    if(utility_id <= 3, capacity_pool_1, capacity_pool_2) * capacity_kw
        / nullif(sum(capacity_kw) OVER (PARTITION BY utility_id <= 3), 0) AS former_cost,
    round((current_cost - former_cost)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS cost_change
FROM (
    SELECT bill_month, '4Month' AS bill_type, account_id, utility_id, sum(capacity_kw) AS capacity_kw
    FROM prorated_capacity
    JOIN accounts USING (account_id)
    WHERE bill_month = DATE '2014-05-01'
    GROUP BY ALL
)
LEFT JOIN pool_lines USING (bill_month, bill_type)
