SELECT DISTINCT account_id, consumption, reading_period, reading_year, read_dt, service_address
FROM water_rows JOIN latest_rows USING (cust_no, cust_sequence)
