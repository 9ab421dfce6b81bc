SELECT account_id, service_address, winter_average, effective_date
FROM water_rows JOIN winter_averages USING (cust_no, cust_sequence)
