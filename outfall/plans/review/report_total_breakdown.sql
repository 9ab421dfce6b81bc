SELECT *, (water_rows * latest_flow)::DECIMAL(28, 4) AS flow_contribution,
       (water_rows * winter_sum)::DECIMAL(28, 4) AS winter_contribution
FROM (
    SELECT account_id, address_key,
           (SELECT count(*) FROM water_rows r WHERE r.account_id = w.account_id) AS water_rows,
           (SELECT max(read_dt) FROM meter_reads r
            WHERE r.cust_no = w.cust_no AND r.cust_sequence = w.cust_sequence) AS last_read_dt,
           (SELECT sum(consumption) FROM latest r
            WHERE r.cust_no = w.cust_no AND r.cust_sequence = w.cust_sequence)::DECIMAL(28, 4) AS latest_flow,
           (SELECT sum(winter_average) FROM winter_averages r
            WHERE r.cust_no = w.cust_no AND r.cust_sequence = w.cust_sequence)::DECIMAL(28, 4) AS winter_sum
    FROM water w
    WHERE address_key IN (SELECT address_key FROM sewer_only)
)
