-- uses: subzone_energy_cost
SELECT bill_month, account_id,
    row_number() OVER (PARTITION BY bill_month, account_id ORDER BY cost DESC, reading_date, reading_hour)::INT
        AS cost_rank,
    reading_date, reading_hour, cost / 1000 AS energy_cost
FROM (
    SELECT bill_month, account_id, reading_date, reading_hour,
        round(sum(hour_cost)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS cost
    FROM subzone_energy_cost
    WHERE hour_cost IS NOT NULL
    GROUP BY ALL
)
QUALIFY cost_rank <= 5
