-- uses: account_months
WITH records AS (
    SELECT bill_month, a.account_id, utility_id, peak_kw,
        p.date_start = a.date_start AND p.date_end = a.date_end AS counts
    FROM account_months a
    LEFT JOIN peaks p
        ON p.account_id = a.account_id AND p.date_start <= last_day(bill_month) AND p.date_end >= bill_month
    WHERE billed AND utility_id BETWEEN 1 AND 4
)
SELECT bill_month, account_id, utility_id,
    CASE
        WHEN count(counts) = 0 THEN 'no_peak'
        WHEN NOT bool_or(counts) THEN 'wrong_bounds'
        WHEN count(DISTINCT [peak_kw]) FILTER (counts) > 1 THEN 'conflicting_peaks'
        WHEN count(*) FILTER (counts AND peak_kw > 0) = 0 THEN 'no_value'
        WHEN count(*) FILTER (counts) > 1 THEN 'repeated_peak'
    END AS finding,
    count(*) FILTER (counts) AS billed_rows,
    min(peak_kw) FILTER (counts) AS lowest_kw,
    max(peak_kw) FILTER (counts) AS highest_kw,
    max(peak_kw) FILTER (NOT counts) AS ignored_kw
FROM records
GROUP BY bill_month, account_id, utility_id
HAVING finding IS NOT NULL
