SELECT account_id, address_key, sum(consumption)::DECIMAL(28, 4) AS latest_flow
FROM water w LEFT JOIN latest USING (cust_no, cust_sequence)
WHERE address_key <> ''
  AND NOT EXISTS (FROM located a JOIN rate_rows r USING (cust_no, cust_sequence)
                  WHERE a.is_active AND r.is_sewer AND r.rate_final_date IS NULL AND a.address_key = w.address_key)
GROUP BY ALL
