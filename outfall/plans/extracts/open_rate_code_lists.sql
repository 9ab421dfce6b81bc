SELECT cust_no, cust_sequence, substr(string_agg(', ' || code, '' ORDER BY code), 3) AS service_codes
FROM (SELECT DISTINCT cust_no, cust_sequence, upper(rtrim(service_code, ' ')) AS code
      FROM service_rates
      WHERE rate_final_date IS NULL)
WHERE cust_no IS NOT NULL AND cust_sequence IS NOT NULL AND code <> ''
GROUP BY ALL
