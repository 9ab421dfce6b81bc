SELECT * EXCLUDE (is_sewer, is_water),
       CASE WHEN rate_final_date IS NOT NULL THEN 'ENDED'
            WHEN is_sewer THEN 'SEWER'
            WHEN is_water THEN 'WATER'
            ELSE 'OTHER' END AS service_kind
FROM rate_rows
