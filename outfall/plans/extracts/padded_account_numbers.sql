SELECT cust_no, cust_sequence,
       CASE WHEN cust_no BETWEEN -99999 AND 999999 THEN lpad(cust_no::VARCHAR, 6, '0') END AS printed_customer,
       CASE WHEN cust_sequence BETWEEN -99 AND 999 THEN lpad(cust_sequence::VARCHAR, 3, '0') END AS printed_sequence
FROM accounts
