SELECT year(effective_date)::INT AS effective_year, count(*) AS average_rows,
       sum(winter_average)::DECIMAL(28, 4) AS winter_sum
FROM winter_averages
GROUP BY ALL
