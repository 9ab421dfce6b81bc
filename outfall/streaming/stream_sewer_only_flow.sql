SELECT cust_no, cust_sequence, address_key, billable_consumption FROM bills WHERE billing_type = 'MONTHLY FLOW'
