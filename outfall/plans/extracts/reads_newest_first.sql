SELECT CASE WHEN length(cust_no::VARCHAR) <= 6 AND length(cust_sequence::VARCHAR) <= 3
            THEN lpad(cust_no::VARCHAR, 6, '0') || '-' || lpad(cust_sequence::VARCHAR, 3, '0') END AS account_id,
       * EXCLUDE (cust_no, cust_sequence)
FROM meter_reads
ORDER BY account_id NULLS FIRST, read_dt DESC NULLS LAST, ub_meter_con_id NULLS FIRST
