SELECT *,
       (SELECT sum(winter_average) FROM winter_averages w
        WHERE w.cust_no = a.cust_no AND w.cust_sequence = a.cust_sequence)::DECIMAL(28, 4) AS winter_sum
FROM accounts a
