SELECT read_dt::DATE AS read_day, billing_cycle, count(*) AS read_rows,
       count(*) - count(consumption) AS missing_values, sum(consumption)::DECIMAL(28, 4) AS consumption
FROM meter_reads LEFT JOIN (SELECT DISTINCT * FROM accounts) USING (cust_no, cust_sequence)
WHERE read_dt IS NOT NULL
GROUP BY ALL
