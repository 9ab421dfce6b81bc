SELECT address_key, count(DISTINCT account_id) AS account_count, count(*) AS water_rows,
       (SELECT sum(consumption) FROM water_rows w JOIN latest USING (cust_no, cust_sequence)
        WHERE w.address_key = a.address_key)::DECIMAL(28, 4) AS monthly_flow
FROM water_rows a
WHERE address_key IS NOT NULL
GROUP BY address_key
