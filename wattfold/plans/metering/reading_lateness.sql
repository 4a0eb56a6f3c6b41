WITH slots AS (
    SELECT account_id, date_trunc('month', reading_date)::DATE AS bill_month,
        (min(received_at)::DATE - reading_date)::INT AS delay_days, count(DISTINCT row(usage_kwh)) > 1 AS revised
    FROM meter_readings
    GROUP BY account_id, meter_id, reading_date, reading_hour
)
SELECT bill_month, utility_id, delay_days, count(*) AS slot_count, count(*) FILTER (revised) AS revised_count,
    sum(count(*)) OVER (PARTITION BY bill_month, utility_id ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY bill_month, utility_id) AS complete_share
FROM slots
LEFT JOIN accounts USING (account_id)
GROUP BY bill_month, utility_id, delay_days
