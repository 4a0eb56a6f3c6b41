WITH kept AS (
    SELECT * FROM special_loss_records
    WHERE account_id IN (SELECT account_id FROM accounts)
        AND loss_factor > 0 AND valid_from <= coalesce(valid_to, valid_from)
), days AS (
    SELECT account_id,
        unnest(generate_series(date_trunc('month', first_day), until, INTERVAL 1 DAY))::DATE AS loss_date
    FROM (SELECT account_id, min(valid_from) AS first_day FROM kept GROUP BY account_id),
        (SELECT last_day(max(bill_month)) AS until FROM market_bills)
), factors AS (
    SELECT days.account_id, loss_date, first(loss_factor ORDER BY valid_from DESC, loss_factor DESC) AS factor
    FROM days
    LEFT JOIN kept
        ON kept.account_id = days.account_id AND loss_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
    GROUP BY days.account_id, loss_date
)
SELECT date_trunc('month', loss_date)::DATE AS bill_month, account_id, count(*)::INT AS days_in_month,
    count(factor)::INT AS covered_days, avg(coalesce(factor, 1)) AS special_loss_factor
FROM factors
GROUP BY ALL
