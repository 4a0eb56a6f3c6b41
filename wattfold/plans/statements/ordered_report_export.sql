-- uses: utility_cost
SELECT row_number() OVER (ORDER BY zone_id, account_name NULLS FIRST, account_id) AS line_number,
    iso_zone, zone_id, account_id, account_name, cost
FROM utility_cost
