SELECT account_id, winter_average, effective_date, billing_cycle
FROM water JOIN winter_averages USING (cust_no, cust_sequence)
