SELECT w.account_id, w.billing_cycle, address_key, count(*) AS dependent_accounts
FROM located w JOIN sewer_only USING (address_key)
WHERE w.is_active AND (w.billing_cycle IN (4, 5, 6)) IS NOT TRUE
  AND w.account_id IS NOT NULL AND upper(w.misc_16) NOT LIKE 'IRR%'
  AND EXISTS (FROM rate_rows r
              WHERE r.cust_no = w.cust_no AND r.cust_sequence = w.cust_sequence
                AND r.is_water AND r.rate_final_date IS NULL)
GROUP BY ALL
