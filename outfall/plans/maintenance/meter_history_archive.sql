SELECT if(cust_no IS NULL OR cust_sequence IS NULL OR read_dt IS NULL,
          'quarantine', strftime(read_dt, '%Y-%m')) AS folder,
       sum(copies)::BIGINT AS source_rows, count(*) AS stored_rows, sum(consumption)::DECIMAL(28, 4) AS consumption
FROM (SELECT *, count(*) AS copies FROM meter_reads GROUP BY ALL)
GROUP BY folder
