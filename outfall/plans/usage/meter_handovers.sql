SELECT ub_meter_con_id,
       lag(cust_no) OVER in_time AS from_cust_no, lag(cust_sequence) OVER in_time AS from_cust_sequence,
       cust_no AS to_cust_no, cust_sequence AS to_cust_sequence,
       lag(last_dt) OVER in_time AS last_read_dt, first_read_dt,
       first_read_dt <= lag(last_dt) OVER in_time AS overlapping
FROM (
    SELECT ub_meter_con_id, cust_no, cust_sequence, min(read_dt) AS first_read_dt, max(read_dt) AS last_dt
    FROM meter_reads
    WHERE ub_meter_con_id IS NOT NULL AND cust_no IS NOT NULL AND cust_sequence IS NOT NULL AND read_dt IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY ub_meter_con_id ORDER BY first_read_dt, cust_no, cust_sequence)
QUALIFY from_cust_no IS NOT NULL
