-- uses: billable_usage
WITH factors AS (
    SELECT utility_id, voltage_level, bill_month,
        max(adjustment_factor) FILTER (factor_kind = 'standard') AS factor,
        bool_or(factor_kind = 'voltage') AS has_voltage_loss
    FROM loss_factors
    GROUP BY ALL
)
SELECT bill_month, account_id,
    CASE
        WHEN utility_id IS NULL OR utility_id NOT BETWEEN 1 AND 4 THEN 'unknown_utility'
        WHEN b.usage_kwh IS NULL THEN 'null_usage'
        WHEN utility_id = 1 THEN CASE
            WHEN rate_per_mwh IS NULL THEN 'no_tariff'
            WHEN cost_factor IS NULL OR fee_per_kwh IS NULL THEN 'no_merchant_terms'
            ELSE 'costed'
        END
        WHEN factor IS NULL THEN 'no_loss_factor'
        WHEN NOT has_voltage_loss THEN 'no_voltage_loss'
        WHEN price_per_mwh IS NULL THEN 'no_price'
        ELSE 'costed'
    END AS outcome,
    count(*) AS reading_count, sum(b.usage_kwh) AS usage_kwh
FROM billable_usage b
LEFT JOIN utility_hourly_rates USING (utility_id, zone_id, voltage_level, service_class, reading_date, reading_hour)
LEFT JOIN day_ahead_prices USING (zone_id, reading_date, reading_hour)
LEFT JOIN factors USING (utility_id, voltage_level, bill_month)
GROUP BY ALL
