WITH zeros AS (SELECT * FROM monthly WHERE monthly_use = 0),
firsts AS (
    FROM zeros ANTI JOIN (SELECT cust_no, cust_sequence, month_no + 1 AS month_no FROM zeros)
    USING (cust_no, cust_sequence, month_no)
),
lasts AS (
    FROM zeros ANTI JOIN (SELECT cust_no, cust_sequence, month_no - 1 AS month_no FROM zeros)
    USING (cust_no, cust_sequence, month_no)
),
streaks AS (
    SELECT *,
           (SELECT min(l.month_no) FROM lasts l
            WHERE l.cust_no = f.cust_no AND l.cust_sequence = f.cust_sequence AND l.month_no >= f.month_no) AS last_no
    FROM firsts f
)
SELECT cust_no, cust_sequence, reading_year AS from_year, reading_period AS from_period,
       last_no - month_no + 1 AS month_count,
       NOT EXISTS (FROM monthly m
                   WHERE m.cust_no = s.cust_no AND m.cust_sequence = s.cust_sequence
                     AND m.month_no > last_no) AS ongoing
FROM streaks s
WHERE last_no - month_no >= 2
