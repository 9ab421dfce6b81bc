SELECT upper(replace(rtrim(category, ' '), 'ß', 'SS')) AS category, unit_type, billing_type,
       count(DISTINCT lot_no) AS lot_count, count(cust_no) AS active_accounts
FROM premises LEFT JOIN (SELECT DISTINCT * FROM account_rows WHERE is_active) USING (lot_no)
GROUP BY ALL
