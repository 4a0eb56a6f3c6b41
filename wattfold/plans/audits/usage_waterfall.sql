-- uses: subzone_energy_cost
SELECT bill_month, utility_id, zone_id, coalesce(sum(COLUMNS('_kwh$')), 0)
FROM (
    SELECT bill_month, account_id, usage_kwh AS billable_kwh FROM billable_usage
    UNION ALL BY NAME
    SELECT bill_month, account_id, usage_kwh AS matched_kwh, special_kwh, adjusted_kwh FROM loss_adjusted_usage
    UNION ALL BY NAME
    SELECT bill_month, account_id, settled_kwh FROM settled_usage
    UNION ALL BY NAME
    SELECT bill_month, account_id, settled_kwh AS priced_kwh FROM subzone_energy_cost
)
JOIN accounts USING (account_id)
GROUP BY ALL
