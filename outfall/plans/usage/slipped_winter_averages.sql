WITH winters AS (
    SELECT cust_no, cust_sequence, reading_year + if(reading_period = 12, 1, 0) AS winter_year,
           sum(monthly_use)::DOUBLE / count(*) AS computed_average
    FROM monthly
    WHERE reading_period IN (12, 1, 2, 3)
    GROUP BY ALL
    HAVING count(*) >= 3 AND computed_average > 0
),
on_file AS (
    SELECT cust_no, cust_sequence, year(effective_date)::INT AS winter_year,
           last(winter_average ORDER BY effective_date, winter_average) AS stored_average
    FROM winter_averages
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
tried AS (
    SELECT *, pow(10, places)::HUGEINT AS factor
    FROM (SELECT *, unnest(range(1, 20))::INT AS places
          FROM winters JOIN on_file USING (cust_no, cust_sequence, winter_year))
)
SELECT cust_no, cust_sequence, winter_year, stored_average, computed_average, places,
       ((((stored_average::DECIMAL(28, 4) * 10000)::HUGEINT + factor // 2) // factor)::DECIMAL(28, 0)
        * 0.0001)::DECIMAL(18, 4) AS suggested_average
FROM tried
WHERE stored_average / computed_average BETWEEN pow(10, places - 0.15) AND pow(10, places + 0.15)
