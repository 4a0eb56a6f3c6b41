-- uses: prorated_capacity, pool_lines
SELECT bill_month, bill_type, account_id, capacity_group, capacity_kw,
    capacity_kw / nullif(sum(capacity_kw) OVER (PARTITION BY bill_month, bill_type, capacity_group), 0)
        AS capacity_share,
    capacity_share * if(capacity_group = 1, capacity_pool_1, capacity_pool_2) AS capacity_cost
FROM (
    SELECT bill_month, account_id, capacity_group, sum(capacity_kw) AS capacity_kw
    FROM prorated_capacity
    GROUP BY ALL
)
JOIN pool_lines USING (bill_month)
