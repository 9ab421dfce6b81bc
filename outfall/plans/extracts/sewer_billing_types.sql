SELECT cust_no, cust_sequence, category, unit_type, billing_type FROM sewer
