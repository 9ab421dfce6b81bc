SELECT *,
       EXISTS (FROM rate_rows r
               WHERE r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence
                 AND is_water AND rate_final_date IS NULL) AS has_water_rate
FROM accounts a
