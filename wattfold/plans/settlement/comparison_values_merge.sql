-- uses: billable_usage, initial_settlement
WITH updates AS (
    SELECT *, true AS updated
    FROM (
        SELECT account_id, bill_month, sum(usage_kwh) AS usage_kwh
        FROM billable_usage
        WHERE bill_month = DATE '2014-05-01'
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT account_id, bill_month, sum(zone_energy_bill * zone_share)::DECIMAL(19, 4) AS cost
        FROM initial_settlement
        GROUP BY ALL
    ) USING (account_id, bill_month)
)
SELECT account_id, bill_month, coalesce(usage_kwh, v.original_usage_kwh) AS original_usage_kwh,
    coalesce(cost, v.initial_energy_cost) AS initial_energy_cost,
    CASE WHEN updated IS NULL THEN 'kept' WHEN was_there THEN 'updated' ELSE 'inserted' END AS merge_action
FROM (SELECT *, true AS was_there FROM comparison_values) v
FULL JOIN updates USING (account_id, bill_month)
