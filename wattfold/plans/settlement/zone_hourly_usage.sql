-- uses: loss_adjusted_usage, zone_ufe
SELECT utility_id, zone_id, reading_date, reading_hour,
    count(DISTINCT account_id) AS account_count, sum(adjusted_kwh) AS zone_total_kwh, ufe_mwh
FROM loss_adjusted_usage
JOIN zone_ufe USING (utility_id, zone_id, reading_date, reading_hour)
WHERE utility_id IN (2, 3, 4)
GROUP BY ALL
