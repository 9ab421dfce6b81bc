SELECT cust_no, cust_sequence, billing_cycle, billing_type,
       (rank() OVER (PARTITION BY billing_cycle, billing_type ORDER BY billable_consumption DESC))::INT AS place,
       service_address, billable_consumption
FROM bills
WHERE billable_consumption IS NOT NULL
QUALIFY place <= 10
