WITH billed AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2021-10-01', TIMESTAMP '2024-09-01', INTERVAL 1 MONTH)) AS billed_at
    FROM water_rows
    WHERE address_key IN (SELECT address_key FROM sewer_only WHERE billing_type = 'MONTHLY FLOW')
),
in_force AS (
    SELECT *,
           (SELECT max(m.read_dt) FROM meter_reads m
            WHERE m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence AND m.read_dt < billed_at) AS read_dt
    FROM billed b
)
SELECT billed_at::DATE AS billing_date, address_key, sum(consumption)::DECIMAL(28, 4) AS monthly_flow
FROM in_force
LEFT JOIN (SELECT DISTINCT * EXCLUDE (ub_meter_con_id) FROM meter_reads) USING (cust_no, cust_sequence, read_dt)
GROUP BY ALL
