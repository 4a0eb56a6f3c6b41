SELECT if(lower(b.bill_type) = 'i', 'I', '4Month') AS bill_type, bill_month,
    ancillary_pool, adjustment_pool, capacity_pool_1, coalesce(capacity_pool_2, 0) AS capacity_pool_2
FROM market_bills b
WHERE line_type = 'pool' AND lower(b.bill_type) IN ('i', '4month')
