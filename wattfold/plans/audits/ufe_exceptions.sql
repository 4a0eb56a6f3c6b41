-- uses: zone_hourly_usage
SELECT * EXCLUDE (account_count), ufe_mwh * 1000 / nullif(zone_total_kwh, 0) AS uplift,
    CASE
        WHEN coalesce(zone_total_kwh, 0) = 0 THEN 'no_load'
        WHEN uplift < -1 THEN 'reversed'
        WHEN abs(uplift) > 0.25 THEN 'outsized'
    END AS finding
FROM zone_hourly_usage
WHERE finding IS NOT NULL
