SELECT r.*, service_code
FROM meter_reads r JOIN rate_rows USING (cust_no, cust_sequence)
WHERE is_water AND rate_final_date IS NULL
