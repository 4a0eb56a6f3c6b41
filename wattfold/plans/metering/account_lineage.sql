-- A search from every account, which suits small tables only.
WITH RECURSIVE holders AS (
    SELECT DISTINCT account_id, meter_id FROM meter_readings SEMI JOIN accounts USING (account_id)
), reached (origin, account_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT origin, b.account_id FROM reached JOIN holders a USING (account_id) JOIN holders b USING (meter_id)
)
SELECT origin AS account_id, min(reached.account_id) AS site_id, count(*) AS site_accounts,
    min(go_live_date) AS site_go_live_date
FROM reached JOIN accounts USING (account_id)
GROUP BY origin
