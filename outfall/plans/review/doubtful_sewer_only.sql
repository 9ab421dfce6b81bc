SELECT cust_no, cust_sequence, string_agg(code, ', ' ORDER BY code) AS water_codes,
       CASE WHEN account_id IS NULL THEN 'WIDE_ID'
            WHEN misc_16 IS NULL THEN 'NO_MARKER'
            WHEN upper(misc_16) LIKE 'IRR%' THEN 'IRRIGATION'
            ELSE 'FUTURE_END' END AS cause
FROM sewer_only
JOIN (SELECT DISTINCT cust_no, cust_sequence, upper(rtrim(service_code, ' ')) AS code
      FROM rate_rows
      WHERE is_water AND (rate_final_date IS NULL OR rate_final_date >= DATE '2024-09-01'))
USING (cust_no, cust_sequence)
GROUP BY ALL
