WITH current_figures AS (
    SELECT cust_no, cust_sequence, 'MONTHLY FLOW' AS measure, consumption AS amount
    FROM (SELECT DISTINCT * EXCLUDE (ub_meter_con_id) FROM meter_reads)
    WHERE read_dt::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-09-01'
    QUALIFY read_dt = max(read_dt) OVER (PARTITION BY cust_no, cust_sequence)
    UNION ALL
    SELECT cust_no, cust_sequence, 'WINTER AVERAGE', last(winter_average ORDER BY effective_date, winter_average)
    FROM winter_averages
    WHERE effective_date <= DATE '2024-09-01' AND winter_average IS NOT NULL
    GROUP BY cust_no, cust_sequence
)
SELECT cust_no, cust_sequence, billing_type,
       (SELECT sum(amount) FROM water_rows w JOIN current_figures USING (cust_no, cust_sequence)
        WHERE w.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS billable_consumption
FROM sewer_only s
