SELECT s.cust_no, s.cust_sequence, address_key,
       min(winter_average)::DECIMAL(28, 4) AS lowest, max(winter_average)::DECIMAL(28, 4) AS highest
FROM sewer s LEFT JOIN (FROM water JOIN winter_averages USING (cust_no, cust_sequence)) USING (address_key)
WHERE year(effective_date) = 2024
GROUP BY ALL
