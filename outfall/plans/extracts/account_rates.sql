SELECT * FROM accounts JOIN service_rates USING (cust_no, cust_sequence)
