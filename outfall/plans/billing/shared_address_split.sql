WITH shared AS (
    SELECT *, (billable_consumption * 10000)::HUGEINT AS steps,
           count(*) OVER (PARTITION BY address_key, billing_type) AS n,
           row_number() OVER (PARTITION BY address_key, billing_type ORDER BY cust_no, cust_sequence) AS place
    FROM bills
    WHERE billable_consumption IS NOT NULL
)
SELECT cust_no, cust_sequence, address_key, billing_type, billable_consumption AS address_total, n AS sharing_accounts,
       ((steps // n + if(place = 1, steps % n, 0))::DECIMAL(32, 0) * 0.0001)::DECIMAL(28, 4) AS account_share
FROM shared
