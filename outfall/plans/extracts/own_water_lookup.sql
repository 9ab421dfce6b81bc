SELECT cust_no, cust_sequence, own_water_account FROM sewer
