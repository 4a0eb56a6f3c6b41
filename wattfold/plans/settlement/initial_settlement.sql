-- uses: initial_settlement_by_month
SELECT * FROM initial_settlement_by_month WHERE bill_month = DATE '2014-05-01'
