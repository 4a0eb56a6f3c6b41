-- uses: account_usage_summary, pool_lines
SELECT s.bill_month, account_id, usage_share, usage_share * t.ancillary_pool AS ancillary_cost,
    usage_share * t.adjustment_pool AS adjustment_cost, usage_share * i.adjustment_pool AS initial_adjustment_cost
FROM account_usage_summary s
LEFT JOIN pool_lines t ON t.bill_month = s.bill_month AND t.bill_type = '4Month'
LEFT JOIN pool_lines i ON i.bill_month = s.bill_month AND i.bill_type = 'I'
