SELECT * FROM winter_averages WHERE year(effective_date) = 2024
