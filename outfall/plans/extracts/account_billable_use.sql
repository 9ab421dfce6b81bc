SELECT cust_no, cust_sequence, sewer_only, billing_type, billable_consumption FROM (FROM bills UNION ALL FROM own_bills)
