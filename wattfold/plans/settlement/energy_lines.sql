SELECT if(lower(b.bill_type) = 'i', 'I', '4Month') AS bill_type, bill_month, zone_id, zone_energy_bill
FROM market_bills b
WHERE line_type = 'energy' AND lower(b.bill_type) IN ('i', '4month')
