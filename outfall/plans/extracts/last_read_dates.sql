SELECT cust_no, cust_sequence, max(read_dt) AS last_read_dt
FROM meter_reads
WHERE cust_no IS NOT NULL AND cust_sequence IS NOT NULL
GROUP BY ALL
