SELECT *,
       (SELECT max(read_dt) FROM meter_reads r
        WHERE r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence) AS last_read_dt
FROM accounts a
