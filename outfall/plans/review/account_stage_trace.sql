WITH facts AS (
    SELECT a.cust_no, a.cust_sequence, account_id, service_address, misc_16,
           CASE WHEN is_active IS NOT TRUE THEN 'NOT_ACTIVE'
                WHEN (billing_cycle IN (4, 5, 6)) IS NOT TRUE THEN 'OTHER_CYCLE'
                WHEN p.lot_no IS NULL THEN 'NO_LOT' END AS dropped,
           count(*) FILTER (is_sewer) AS sewer_rates,
           count(*) FILTER (is_sewer AND rate_final_date IS NULL) AS open_sewer_rates,
           count(*) FILTER (is_water) AS water_rates,
           count(*) FILTER (is_water AND rate_final_date IS NULL) AS open_water_rates
    FROM account_rows a
    LEFT JOIN premises p ON p.lot_no = a.lot_no
    LEFT JOIN rate_rows r ON r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence
    GROUP BY ALL
)
SELECT cust_no, cust_sequence, account_id, service_address,
       coalesce(dropped, CASE WHEN sewer_rates = 0 THEN 'NO_RATE'
                              WHEN open_sewer_rates = 0 THEN 'RATE_ENDED'
                              ELSE 'SELECTED' END) AS sewer_outcome,
       coalesce(dropped, CASE WHEN water_rates = 0 THEN 'NO_RATE'
                              WHEN open_water_rates = 0 THEN 'RATE_ENDED'
                              WHEN misc_16 IS NULL THEN 'NO_MARKER'
                              WHEN upper(misc_16) LIKE 'IRR%' THEN 'IRRIGATION'
                              ELSE 'SELECTED' END) AS water_outcome,
       EXISTS (FROM sewer_only s WHERE s.cust_no = f.cust_no AND s.cust_sequence = f.cust_sequence) AS in_report
FROM facts f
