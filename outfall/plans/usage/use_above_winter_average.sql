SELECT cust_no, cust_sequence, reading_year, reading_period, monthly_use, effective_date, winter_average,
       greatest(monthly_use - winter_average, 0)::DECIMAL(28, 4) AS excess
FROM monthly JOIN winter_averages USING (cust_no, cust_sequence)
WHERE winter_average IS NOT NULL AND year(effective_date) * 12 + month(effective_date) - 1 <= month_no
QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence, month_no
                           ORDER BY effective_date DESC, winter_average DESC) = 1
