SELECT cust_no, cust_sequence, ub_meter_con_id, read_dt,
       count(*) AS read_rows, count(DISTINCT consumption) AS value_count,
       min(consumption) AS lowest, max(consumption) AS highest, bool_or(read_dt = last_read_dt) AS is_latest
FROM (SELECT *, max(read_dt) OVER (PARTITION BY cust_no, cust_sequence) AS last_read_dt FROM meter_reads)
WHERE cust_no IS NOT NULL AND cust_sequence IS NOT NULL AND ub_meter_con_id IS NOT NULL
  AND read_dt IS NOT NULL AND consumption IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
