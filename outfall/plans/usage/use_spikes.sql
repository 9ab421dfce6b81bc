SELECT m.cust_no, m.cust_sequence, m.reading_year, m.reading_period, m.monthly_use,
       median(e.monthly_use::DECIMAL(30, 5))::DOUBLE AS baseline, count(*)::INT AS baseline_months
FROM monthly m
JOIN monthly e ON e.cust_no = m.cust_no AND e.cust_sequence = m.cust_sequence
              AND e.month_no BETWEEN m.month_no - 12 AND m.month_no - 1
GROUP BY m.cust_no, m.cust_sequence, m.reading_year, m.reading_period, m.monthly_use
HAVING count(*) >= 6 AND baseline > 0 AND m.monthly_use > 3 * median(e.monthly_use::DECIMAL(30, 5))
