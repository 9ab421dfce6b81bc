SELECT DISTINCT cust_no, cust_sequence, account_id FROM account_rows
