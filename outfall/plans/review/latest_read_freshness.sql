SELECT *, (DATE '2024-09-01' - last_read_dt::DATE)::INT AS age_days,
       CASE WHEN last_read_dt IS NULL THEN 'NEVER_READ'
            WHEN last_read_dt >= TIMESTAMP '2024-09-02' THEN 'FUTURE'
            WHEN last_read_dt < TIMESTAMP '2024-01-01' THEN 'STALE'
            ELSE 'CURRENT' END AS finding
FROM (
    SELECT account_id,
           (SELECT count(*) FROM sewer_only s
            WHERE s.address_key = w.address_key AND s.billing_type = 'MONTHLY FLOW') AS dependent_accounts,
           (SELECT max(read_dt) FROM meter_reads r
            WHERE r.cust_no = w.cust_no AND r.cust_sequence = w.cust_sequence) AS last_read_dt
    FROM water w
)
WHERE dependent_accounts > 0
