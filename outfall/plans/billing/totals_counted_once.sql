WITH once AS (
    SELECT cust_no, cust_sequence, 'MONTHLY FLOW' AS measure, consumption AS amount
    FROM (SELECT DISTINCT * FROM latest_rows)
    UNION ALL
    SELECT cust_no, cust_sequence, 'WINTER AVERAGE', last(winter_average ORDER BY effective_date, winter_average)
    FROM winter_averages
    WHERE year(effective_date) = 2024 AND winter_average IS NOT NULL
    GROUP BY cust_no, cust_sequence
)
SELECT *, (reported - corrected)::DECIMAL(28, 4) AS overstated
FROM (
    SELECT cust_no, cust_sequence, billing_type, billable_consumption AS reported,
           (SELECT sum(amount) FROM water w JOIN once USING (cust_no, cust_sequence)
            WHERE w.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS corrected
    FROM bills s
)
