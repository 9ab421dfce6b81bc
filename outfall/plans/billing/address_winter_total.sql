SELECT address_key, sum(winter_average)::DECIMAL(28, 4) AS winter_total,
       (sum(winter_average) FILTER (year(effective_date) = 2024))::DECIMAL(28, 4) AS year_total
FROM water_rows LEFT JOIN winter_averages USING (cust_no, cust_sequence)
WHERE address_key IS NOT NULL
GROUP BY address_key
