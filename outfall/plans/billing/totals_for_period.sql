WITH narrowed AS (
    SELECT DISTINCT cust_no, cust_sequence, 'MONTHLY FLOW' AS measure, consumption AS amount
    FROM meter_reads
    WHERE reading_period = 7 AND reading_year = 2024
    QUALIFY read_dt = max(read_dt) OVER (PARTITION BY cust_no, cust_sequence)
    UNION ALL
    SELECT cust_no, cust_sequence, 'WINTER AVERAGE', winter_average
    FROM winter_averages
    WHERE year(effective_date) = 2024 AND month(effective_date) = 7
),
added AS (SELECT * FROM water_rows JOIN narrowed USING (cust_no, cust_sequence) WHERE amount IS NOT NULL)
SELECT cust_no, cust_sequence, billing_type,
       (SELECT count(*) FROM water w WHERE w.address_key = s.address_key) AS linked_accounts,
       (SELECT count(DISTINCT a.account_id) FROM added a
        WHERE a.address_key = s.address_key AND measure = s.billing_type) AS contributing_accounts,
       (SELECT sum(amount) FROM added a
        WHERE a.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS billable_consumption
FROM sewer_only s
