-- uses: billable_usage, energy_lines
WITH quotas AS (
    SELECT *, round(zone_energy_bill * 100)::HUGEINT AS cents,
        sum(usage_wh) OVER (PARTITION BY bill_month, zone_id) AS zone_wh,
        abs(cents) * usage_wh // zone_wh AS whole, abs(cents) * usage_wh % zone_wh AS remainder
    FROM (
        SELECT bill_month, account_id, zone_id, sum(round(usage_kwh * 1000)::BIGINT)::BIGINT AS usage_wh
        FROM billable_usage
        GROUP BY ALL
    )
    JOIN energy_lines USING (bill_month, zone_id)
    WHERE bill_type = '4Month' AND zone_energy_bill IS NOT NULL AND usage_wh > 0
), ranked AS (
    SELECT *, abs(cents) - sum(whole) OVER (PARTITION BY bill_month, zone_id) AS leftover,
        row_number() OVER (PARTITION BY bill_month, zone_id ORDER BY remainder DESC, account_id) AS place
    FROM quotas
)
SELECT bill_month, account_id, zone_id, usage_wh,
    (sign(cents) * (whole + if(place <= leftover, 1, 0)))::BIGINT AS amount_cents
FROM ranked
