SELECT cust_no, cust_sequence, account_id, service_address FROM sewer ANTI JOIN water USING (account_id)
