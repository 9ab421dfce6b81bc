WITH totals AS (
    SELECT coalesce(nullif(city_key, ''), 'UNKNOWN') AS city, coalesce(unit_type, 'UNKNOWN') AS unit_type,
           reading_year, reading_period, count(*) AS account_count, sum(monthly_use)::DECIMAL(28, 4) AS total_use
    FROM monthly LEFT JOIN located USING (cust_no, cust_sequence)
    GROUP BY ALL
)
SELECT *,
       (SELECT p.total_use FROM totals p
        WHERE p.city = t.city AND p.unit_type = t.unit_type AND p.reading_period = t.reading_period
          AND p.reading_year = t.reading_year - 1) AS prior_year_use
FROM totals t
