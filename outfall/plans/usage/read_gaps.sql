SELECT cust_no, cust_sequence,
       floor((month_no + 1) / 12)::INT AS from_year, reading_period % 12 + 1 AS from_period,
       floor((next_month - 1) / 12)::INT AS to_year, (next_period + 10) % 12 + 1 AS to_period,
       next_month - month_no - 1 AS month_count
FROM (
    SELECT *, lead(month_no) OVER by_month AS next_month, lead(reading_period) OVER by_month AS next_period
    FROM monthly
    WINDOW by_month AS (PARTITION BY cust_no, cust_sequence ORDER BY month_no)
)
WHERE next_month > month_no + 1
