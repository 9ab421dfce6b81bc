WITH asked AS (
    SELECT * FROM bills WHERE account_id = (SELECT min(account_id) FROM bills WHERE linked_water_accounts IS NOT NULL)
),
followed AS (
    SELECT cust_no, cust_sequence, service_address FROM asked
    UNION
    SELECT cust_no, cust_sequence, service_address FROM water SEMI JOIN asked USING (address_key)
    UNION
    SELECT cust_no, cust_sequence, service_address FROM located WHERE starts_with(address_key, '1  QUORRELMOOR')
),
stages AS (
    SELECT cust_no, cust_sequence, 'ACCOUNT' AS stage, acct_status AS detail FROM accounts
    UNION ALL BY NAME
    SELECT cust_no, cust_sequence, 'RATE' AS stage, service_code AS detail, rate_final_date AS dated FROM service_rates
    UNION ALL BY NAME
    SELECT cust_no, cust_sequence, 'SEWER' AS stage, service_code AS detail FROM sewer_rows
    UNION ALL BY NAME
    SELECT cust_no, cust_sequence, 'WATER' AS stage, service_code AS detail FROM all_water_rows
    UNION ALL BY NAME
    SELECT *, 'WINTER' AS stage, winter_average AS amount, effective_date AS dated FROM winter_averages
    UNION ALL BY NAME
    SELECT *, 'READ' AS stage, consumption AS amount, read_dt AS dated FROM meter_reads
    UNION ALL BY NAME
    SELECT *, 'LATEST' AS stage, consumption AS amount, read_dt AS dated
    FROM latest SEMI JOIN water USING (cust_no, cust_sequence)
    UNION ALL BY NAME
    SELECT cust_no, cust_sequence, 'REPORT' AS stage, linked_water_accounts AS detail, billable_consumption AS amount
    FROM bills
)
SELECT cust_no, cust_sequence, service_address, stage, detail, amount::DECIMAL(28, 4) AS amount,
       dated::TIMESTAMP AS dated, reading_period, reading_year, ub_meter_con_id
FROM followed JOIN stages USING (cust_no, cust_sequence)
