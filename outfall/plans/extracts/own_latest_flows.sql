SELECT cust_no, cust_sequence, s.billing_type, billable_consumption AS consumption
FROM sewer s LEFT JOIN (FROM own_bills WHERE billing_type = 'MONTHLY FLOW') USING (cust_no, cust_sequence)
