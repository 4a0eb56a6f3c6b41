-- uses: billable_usage
-- The rows of zone_load_forecast without the prediction.
WITH may AS (FROM billable_usage WHERE bill_month = DATE '2014-05-01' AND zone_id IS NOT NULL),
zones AS (
    SELECT zone_id, coalesce(sum(usage_kwh) FILTER (reading_hour BETWEEN 1 AND 24), 0) / 576 AS baseline_kwh
    FROM may WHERE day(reading_date) <= 24 GROUP BY zone_id
), hours AS (
    SELECT *, make_date(2014, 5, 25 + n // 24) AS reading_date, (n % 24 + 1)::INT AS reading_hour
    FROM (SELECT *, unnest(range(168)) AS n FROM zones)
)
SELECT zone_id, reading_date, reading_hour, coalesce(sum(usage_kwh), 0) AS actual_kwh, baseline_kwh
FROM hours LEFT JOIN may USING (zone_id, reading_date, reading_hour)
GROUP BY ALL
