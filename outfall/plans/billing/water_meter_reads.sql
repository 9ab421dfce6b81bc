SELECT account_id, consumption, reading_period, reading_year, read_dt, ub_meter_con_id, service_address
FROM water_rows JOIN meter_reads USING (cust_no, cust_sequence)
