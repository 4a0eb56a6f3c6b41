-- uses: billable_usage, energy_lines
-- Holds the accounts that are over their cap and shares the rest again, until the rate stays put.
WITH RECURSIVE members AS (
    SELECT account_id, zone_id, usage_kwh, zone_energy_bill::DOUBLE AS bill,
        if(initial_energy_cost > 0, 1.25 * initial_energy_cost::DOUBLE, NULL) AS cost_cap
    FROM (
        SELECT bill_month, account_id, zone_id, round(sum(usage_kwh)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS usage_kwh
        FROM billable_usage
        GROUP BY ALL
    )
    JOIN energy_lines USING (bill_month, zone_id)
    LEFT JOIN comparison_values USING (bill_month, account_id)
    WHERE bill_month = DATE '2014-05-01' AND bill_type = '4Month' AND zone_energy_bill > 0 AND usage_kwh > 0
), rates (zone_id, held, rate) AS (
    SELECT zone_id, 0::BIGINT, max(bill) / sum(usage_kwh) FROM members GROUP BY zone_id
    UNION ALL
    SELECT zone_id, count(*) FILTER (over_cap),
        coalesce((max(bill) - sum(cost_cap) FILTER (over_cap)) / sum(usage_kwh) FILTER (NOT over_cap), 'inf'::DOUBLE)
    FROM (SELECT *, coalesce(rate * usage_kwh > cost_cap, false) AS over_cap FROM members JOIN rates USING (zone_id))
    GROUP BY zone_id
    HAVING count(*) FILTER (over_cap) > max(held)
)
SELECT account_id, zone_id, usage_kwh, cost_cap, least(cost_cap, rate * usage_kwh) AS allocated_cost
FROM members
JOIN (SELECT zone_id, arg_max(rate, held) AS rate FROM rates GROUP BY zone_id) USING (zone_id)
