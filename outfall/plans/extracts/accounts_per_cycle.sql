SELECT billing_cycle, count(cust_no) AS active_accounts
FROM (VALUES (4), (5), (6)) cycles (billing_cycle)
LEFT JOIN (SELECT DISTINCT * FROM account_rows WHERE is_active) USING (billing_cycle)
GROUP BY billing_cycle
