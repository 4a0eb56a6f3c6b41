WITH market_hours AS (
    SELECT utility_id, zone_id, reading_date, reading_hour, max(ufe_mwh) AS ufe_mwh,
        max(price_per_mwh) FILTER (subzone_description ILIKE 'NYISO%') AS price
    FROM subzone_prices
    GROUP BY ALL
), factors AS (
    SELECT utility_id, voltage_level, bill_month, max(adjustment_factor) AS factor
    FROM loss_factors
    WHERE factor_kind = 'standard'
    GROUP BY ALL
)
SELECT bill_month, r.account_id,
    CASE
        WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN go_live_date IS NULL OR reading_date < go_live_date OR cancel_date < bill_month THEN 'not_billable'
        WHEN utility_id IS NULL OR utility_id NOT BETWEEN 1 AND 4 THEN 'unknown_utility'
        WHEN r.usage_kwh IS NULL THEN 'null_usage'
        WHEN factor IS NULL THEN 'no_loss_factor'
        WHEN if(utility_id = 1, ufe_rate, ufe_mwh) IS NULL THEN 'no_ufe'
        WHEN price IS NULL THEN 'no_price'
        ELSE 'priced'
    END AS outcome,
    count(*) AS reading_count, sum(r.usage_kwh) AS usage_kwh
FROM (SELECT *, date_trunc('month', reading_date)::DATE AS bill_month FROM meter_readings) r
LEFT JOIN accounts a ON a.account_id = r.account_id
LEFT JOIN factors USING (utility_id, voltage_level, bill_month)
LEFT JOIN utility_monthly_rates USING (utility_id, bill_month)
LEFT JOIN market_hours USING (utility_id, zone_id, reading_date, reading_hour)
GROUP BY ALL
