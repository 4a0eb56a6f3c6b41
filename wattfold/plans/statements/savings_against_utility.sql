-- uses: true_up_balance, utility_cost
SELECT *, savings / nullif(utility_amount, 0) AS savings_rate,
    rank() OVER (PARTITION BY utility_id ORDER BY savings DESC) AS savings_rank
FROM (
    SELECT account_id, utility_id, cost AS utility_amount, true_up_amount AS market_amount,
        round((cost - true_up_amount)::TEXT::DECIMAL(38, 22), 2)::DOUBLE AS savings
    FROM true_up_balance
    JOIN utility_cost USING (account_id)
    JOIN accounts USING (account_id)
    WHERE presence <> 'initial_only' AND cost IS NOT NULL
)
