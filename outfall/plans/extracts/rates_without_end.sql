SELECT * FROM service_rates WHERE rate_final_date IS NULL
