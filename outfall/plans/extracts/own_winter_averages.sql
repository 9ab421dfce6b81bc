SELECT cust_no, cust_sequence, s.billing_type, billable_consumption AS winter_average
FROM sewer s LEFT JOIN (FROM own_bills WHERE billing_type = 'WINTER AVERAGE') USING (cust_no, cust_sequence)
