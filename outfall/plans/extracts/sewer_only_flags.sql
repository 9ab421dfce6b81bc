SELECT cust_no, cust_sequence, account_id, own_water_account, sewer_only FROM listed
