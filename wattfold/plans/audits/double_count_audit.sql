-- uses: billable_usage
SELECT * FROM (
    SELECT bill_month, account_id, extra_readings,
        (
            SELECT count(DISTINCT adjustment_factor) FROM loss_factors f
            WHERE f.utility_id = b.utility_id AND f.voltage_level = b.voltage_level AND f.bill_month = b.bill_month
                AND factor_kind = 'standard'
        ) AS factor_count,
        (
            SELECT count(*) FROM loss_factors f
            WHERE f.utility_id = b.utility_id AND f.voltage_level = b.voltage_level AND f.bill_month = b.bill_month
                AND factor_kind = 'voltage'
        ) AS voltage_rows,
        (
            SELECT count(DISTINCT subzone_id) FROM subzone_prices s
            WHERE s.utility_id = b.utility_id AND s.zone_id = b.zone_id
                AND date_trunc('month', reading_date) = b.bill_month AND subzone_description ILIKE 'NYISO%'
        ) AS subzone_count,
        (
            SELECT count(*) FROM peaks p
            WHERE p.account_id = b.account_id
                AND date_start = make_date(first_year, 5, 1) AND date_end = make_date(first_year + 1, 4, 30)
        ) AS peak_rows
    FROM (
        SELECT bill_month, account_id, utility_id, zone_id, voltage_level,
            year(bill_month - INTERVAL 4 MONTH) AS first_year,
            count(*) - count(DISTINCT (meter_id, reading_date, reading_hour)) AS extra_readings
        FROM billable_usage
        GROUP BY ALL
    ) b
)
WHERE extra_readings > 0 OR greatest(factor_count, voltage_rows, subzone_count, peak_rows) > 1
