WITH judged_months AS (
    SELECT m.cust_no, m.cust_sequence, m.month_no, m.monthly_use,
           CASE WHEN m.monthly_use < 0 THEN 'NEGATIVE'
                WHEN count(e.month_no) >= 6 AND median(e.monthly_use::DECIMAL(30, 5)) > 0
                     AND m.monthly_use > 3 * median(e.monthly_use::DECIMAL(30, 5)) THEN 'SPIKE'
                ELSE 'OK' END AS status
    FROM monthly m
    LEFT JOIN monthly e ON e.cust_no = m.cust_no AND e.cust_sequence = m.cust_sequence
                       AND e.month_no BETWEEN m.month_no - 12 AND m.month_no - 1
    WHERE m.month_no BETWEEN 2021 * 12 + 8 AND 2024 * 12 + 7
    GROUP BY m.cust_no, m.cust_sequence, m.month_no, m.monthly_use
),
calendar AS (
    SELECT cust_no, cust_sequence, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM judged_months
    GROUP BY cust_no, cust_sequence
),
good AS (SELECT *, monthly_use::VARCHAR::DOUBLE AS amount FROM judged_months WHERE status = 'OK')
SELECT c.cust_no, c.cust_sequence,
       (c.month_no // 12)::INT AS reading_year, (c.month_no % 12 + 1)::INT AS reading_period,
       m.monthly_use AS measured, coalesce(m.status, 'MISSING') AS status,
       CASE WHEN b.month_no < a.month_no
            THEN (b.amount * (a.month_no - c.month_no) + a.amount * (c.month_no - b.month_no))
                 / (a.month_no - b.month_no)
            ELSE coalesce(b.amount, a.amount) END AS repaired_use
FROM calendar c
LEFT JOIN judged_months m USING (cust_no, cust_sequence, month_no)
ASOF LEFT JOIN good b ON b.cust_no = c.cust_no AND b.cust_sequence = c.cust_sequence AND b.month_no <= c.month_no
ASOF LEFT JOIN good a ON a.cust_no = c.cust_no AND a.cust_sequence = c.cust_sequence AND a.month_no >= c.month_no
