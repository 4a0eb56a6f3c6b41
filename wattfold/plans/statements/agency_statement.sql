-- uses: true_up_settlement
SELECT *, energy_cost + residual_cost + ancillary_cost + adjustment_cost + capacity_cost AS total_cost
FROM (
    SELECT CASE grouping(agency_code, zone_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'agency' ELSE 'all' END AS total_level,
        agency_code, zone_id, count(DISTINCT account_id) AS account_count,
        coalesce(sum(energy_cost), 0) AS energy_cost, coalesce(sum(residual_cost), 0) AS residual_cost,
        coalesce(sum(ancillary_cost), 0) AS ancillary_cost, coalesce(sum(adjustment_cost), 0) AS adjustment_cost,
        coalesce(sum(capacity_cost), 0) AS capacity_cost
    FROM true_up_settlement
    JOIN (SELECT account_id, agency_code FROM accounts) USING (account_id)
    GROUP BY ROLLUP (agency_code, zone_id)
)
