-- uses: active_accounts, report_amounts
WITH facts AS (
    SELECT bill_month, account_id,
        (bill_month, account_id) IN (SELECT (bill_month, account_id) FROM estimated_usage) AS estimated,
        (bill_month, account_id) IN (SELECT (bill_month, account_id) FROM prorated_capacity) AS holds_capacity,
        (bill_month, account_id) IN (SELECT (bill_month, account_id) FROM account_usage_summary) AS priced,
        (bill_month, account_id) IN (SELECT (bill_month, account_id) FROM comparison_values) AS compared,
        (bill_month, account_id) IN (SELECT (bill_month, account_id) FROM utility_cost_lines) AS costed,
        EXISTS (
            FROM energy_lines e WHERE bill_type = 'I' AND e.bill_month = a.bill_month AND e.zone_id = a.zone_id
        ) AS billed,
        unnest(['initial_settlement', 'true_up_settlement', 'utility_cost']) AS report
    FROM active_accounts a
    WHERE bill_month = DATE '2014-05-01'
)
SELECT report, account_id,
    CASE report
        WHEN 'initial_settlement' THEN CASE
            WHEN NOT estimated THEN 'no_estimate'
            WHEN NOT holds_capacity THEN 'no_capacity'
            WHEN NOT billed THEN 'no_zone_bill'
            ELSE 'no_zone_label'
        END
        WHEN 'true_up_settlement' THEN CASE
            WHEN NOT priced THEN 'no_priced_usage'
            WHEN NOT holds_capacity THEN 'no_capacity'
            WHEN NOT compared THEN 'no_comparison'
            ELSE 'no_zone_bill'
        END
        ELSE if(costed, 'no_zone_label', 'no_cost_line')
    END AS reason
FROM facts
ANTI JOIN report_amounts USING (report, bill_month, account_id)
