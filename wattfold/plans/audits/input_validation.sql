WITH known AS (
    SELECT account_id FROM accounts WHERE account_id IS NOT NULL
), counted (table_name, row_count, checks) AS (
    SELECT 'accounts', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT row(account_id)),
        'null_id': count(*) - count(account_id),
        'unknown_utility': count(*) - count(*) FILTER (utility_id BETWEEN 1 AND 4),
        'unknown_zone': count(*) - count(*) FILTER (zone_id IN (SELECT zone_id FROM zones)),
        'bad_dates': count(*) FILTER (go_live_date IS NULL OR go_live_date > cancel_date)
    } FROM accounts
    UNION ALL SELECT 'meter_readings', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (account_id, meter_id, reading_date, reading_hour)),
        'unknown_account': count(*) FILTER (account_id NOT IN (FROM known)),
        'bad_hour': count(*) FILTER (reading_hour NOT BETWEEN 1 AND 24),
        'null_usage': count(*) - count(usage_kwh),
        'negative_usage': count(*) FILTER (usage_kwh < 0)
    } FROM meter_readings
    UNION ALL SELECT 'peaks', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (account_id, date_start, date_end)),
        'unknown_account': count(*) FILTER (account_id NOT IN (FROM known)),
        'bad_bounds': count(*) FILTER (
            date_start <> make_date(year(date_start), 5, 1) OR date_end <> make_date(year(date_start) + 1, 4, 30))
    } FROM peaks
    UNION ALL SELECT 'comparison_values', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (account_id, bill_month)),
        'unknown_account': count(*) FILTER (account_id NOT IN (FROM known))
    } FROM comparison_values
    UNION ALL SELECT 'account_factors', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (account_id, bill_month)),
        'unknown_account': count(*) FILTER (account_id NOT IN (FROM known))
    } FROM account_factors
    UNION ALL SELECT 'utility_monthly_rates', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (utility_id, bill_month))
    } FROM utility_monthly_rates
    UNION ALL SELECT 'market_bills', count(*), MAP {
        'repeated_key': count(*) - count(DISTINCT (lower(bill_type), bill_month, line_type, zone_id))
    } FROM market_bills
)
SELECT *, violations > 0 AND (
    check_name = 'null_id' OR (check_name = 'repeated_key' AND table_name NOT IN ('meter_readings', 'peaks'))
) AS fatal
FROM (
    SELECT table_name, unnest(map_keys(checks)) AS check_name, row_count, unnest(map_values(checks)) AS violations
    FROM counted
)
