WITH times AS (
    SELECT *, read_dt - lag(read_dt) OVER (PARTITION BY ub_meter_con_id ORDER BY read_dt) AS pause
    FROM (SELECT DISTINCT ub_meter_con_id, read_dt FROM meter_reads)
    WHERE ub_meter_con_id IS NOT NULL AND read_dt IS NOT NULL
)
SELECT ub_meter_con_id, min(read_dt) AS first_read_dt, max(read_dt) AS last_read_dt, count(*) AS read_times
FROM (SELECT *, sum(if(pause > INTERVAL 45 DAY, 1, 0)) OVER (PARTITION BY ub_meter_con_id ORDER BY read_dt) AS spell
      FROM times)
GROUP BY ub_meter_con_id, spell
