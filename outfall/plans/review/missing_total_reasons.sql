SELECT cust_no, cust_sequence, address_key,
       CASE WHEN address_key IS NULL THEN 'NO_ADDRESS'
            WHEN billing_type IS NULL THEN 'UNCLASSIFIED'
            WHEN linked_water_accounts IS NOT NULL AND billing_type = 'MONTHLY FLOW' THEN 'NO_READS'
            WHEN linked_water_accounts IS NOT NULL THEN 'NO_WINTER_AVERAGE'
            WHEN EXISTS (FROM located a JOIN rate_rows USING (cust_no, cust_sequence)
                         WHERE rate_rows.is_water AND a.address_key = s.address_key) THEN 'WATER_EXCLUDED'
            ELSE 'NO_WATER' END AS reason
FROM bills s
WHERE billable_consumption IS NULL
