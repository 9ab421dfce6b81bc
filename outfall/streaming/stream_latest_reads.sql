SELECT cust_no, cust_sequence, read_dt AS last_read_dt, count(*) AS tied_reads,
       sum(consumption)::DECIMAL(28, 4) AS latest_flow
FROM latest
GROUP BY ALL
