SELECT account_id, billing_type, b.billable_consumption AS measured,
       if(b.billable_consumption = 0, 5, b.billable_consumption)::DECIMAL(28, 4) AS billable_consumption,
       coalesce(b.billable_consumption = 0, false) AS defaulted
FROM own_bills b
WHERE billing_type IS NOT NULL
