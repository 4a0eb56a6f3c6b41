-- uses: hourly_loads
WITH loads AS (
    FROM hourly_loads WHERE reading_hour BETWEEN 1 AND 24
), peak_hours AS (
    SELECT bill_month, reading_date AS peak_date, reading_hour AS peak_hour,
        round(sum(kwh)::TEXT::DECIMAL(38, 22), 3)::DOUBLE AS portfolio_kwh
    FROM loads
    GROUP BY bill_month, reading_date, reading_hour
    QUALIFY row_number() OVER (PARTITION BY bill_month ORDER BY portfolio_kwh DESC, reading_date, reading_hour) = 1
)
SELECT bill_month, account_id, peak_date, peak_hour, portfolio_kwh,
    coalesce(sum(kwh) FILTER (reading_date = peak_date AND reading_hour = peak_hour), 0) AS account_kwh,
    account_kwh / nullif(portfolio_kwh, 0) AS peak_share
FROM loads
JOIN peak_hours USING (bill_month)
GROUP BY bill_month, account_id, peak_date, peak_hour, portfolio_kwh
