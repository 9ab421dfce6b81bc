WITH winters AS (
    SELECT cust_no, cust_sequence, reading_year + if(reading_period = 12, 1, 0) AS winter_year,
           count(*) AS months, sum(monthly_use) AS total
    FROM monthly
    WHERE reading_period IN (12, 1, 2, 3)
    GROUP BY ALL
),
on_file AS (
    SELECT cust_no, cust_sequence, year(effective_date)::INT AS winter_year,
           last(winter_average ORDER BY effective_date, winter_average) AS stored_average
    FROM winter_averages
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT cust_no, cust_sequence, winter_year, coalesce(months, 0)::INT AS month_count,
       total::DOUBLE / months AS computed_average, stored_average,
       total NOT BETWEEN (stored_average::DECIMAL(24, 4) - 1) * months::INT
                     AND (stored_average::DECIMAL(24, 4) + 1) * months::INT AS differs
FROM winters FULL JOIN on_file USING (cust_no, cust_sequence, winter_year)
