WITH runs AS (
    SELECT run_id, cycles, try_strptime(run_date, '%m/%d/%Y')::DATE AS run_day
    FROM billing_runs
    WHERE regexp_full_match(run_date, '\d{1,2}/\d{1,2}/\d{4}') AND run_date NOT LIKE '%/0000'
),
run_rows AS (
    SELECT *
    FROM account_rows JOIN rate_rows USING (cust_no, cust_sequence) JOIN premises USING (lot_no)
    JOIN (SELECT DISTINCT run_id, run_day, unnest(cycles) AS billing_cycle FROM runs) USING (billing_cycle)
    WHERE is_active AND rate_final_date IS NULL AND run_day IS NOT NULL
),
run_water AS (SELECT * FROM run_rows WHERE is_water AND upper(misc_16) NOT LIKE 'IRR%' AND account_id IS NOT NULL)
SELECT DISTINCT run_id, run_day AS run_date, year(run_day)::INT AS billing_year,
       account_id, billing_cycle, category, service_address, city, state, zip, service_code, unit_type,
       NULL::VARCHAR AS own_water_account, 'Y' AS sewer_only, billing_type,
       (SELECT string_agg(DISTINCT w.account_id, ', ' ORDER BY w.account_id) FROM run_water w
        WHERE w.run_id = s.run_id AND w.address_key = s.address_key) AS linked_water_accounts,
       (SELECT sum(amount) FROM run_water w JOIN amounts USING (cust_no, cust_sequence)
        WHERE w.run_id = s.run_id AND w.address_key = s.address_key
          AND measure = s.billing_type)::DECIMAL(28, 4) AS billable_consumption
FROM run_rows s
WHERE is_sewer AND NOT EXISTS (FROM run_water w WHERE w.run_id = s.run_id AND w.account_id = s.account_id)
