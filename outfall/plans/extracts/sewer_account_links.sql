SELECT cust_no, cust_sequence, service_address, linked_water_accounts FROM listed
