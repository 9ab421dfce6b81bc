WITH new_rows AS (
    SELECT *,
           CASE WHEN length(cust_no::VARCHAR) <= 6 AND length(cust_sequence::VARCHAR) <= 3
                THEN lpad(cust_no::VARCHAR, 6, '0') || '-' || lpad(cust_sequence::VARCHAR, 3, '0') END AS account_id
    FROM merged_accounts JOIN rate_rows USING (cust_no, cust_sequence) JOIN premises USING (lot_no)
    WHERE upper(rtrim(acct_status, ' ')) = 'ACTIVE' AND billing_cycle IN (4, 5, 6) AND rate_final_date IS NULL
),
new_water AS (SELECT * FROM new_rows WHERE is_water AND upper(misc_16) NOT LIKE 'IRR%' AND account_id IS NOT NULL),
new_amounts AS (
    SELECT cust_no, cust_sequence, 'MONTHLY FLOW' AS measure, consumption AS amount
    FROM (SELECT DISTINCT * EXCLUDE (ub_meter_con_id, origin) FROM merged_reads)
    QUALIFY read_dt = max(read_dt) OVER (PARTITION BY cust_no, cust_sequence)
    UNION ALL
    SELECT * FROM amounts WHERE measure = 'WINTER AVERAGE'
),
new_bills AS (
    SELECT DISTINCT cust_no, cust_sequence,
           (SELECT string_agg(DISTINCT w.account_id, ', ' ORDER BY w.account_id) FROM new_water w
            WHERE w.address_key = s.address_key) AS links,
           (SELECT sum(amount) FROM new_water w JOIN new_amounts USING (cust_no, cust_sequence)
            WHERE w.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS total
    FROM new_rows s
    WHERE is_sewer AND NOT EXISTS (FROM new_water w WHERE w.account_id = s.account_id)
)
SELECT cust_no, cust_sequence,
       CASE WHEN o.cust_no IS NULL THEN 'ADDED' WHEN n.cust_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
       linked_water_accounts AS old_links, links AS new_links,
       billable_consumption AS old_consumption, total AS new_consumption
FROM bills o FULL JOIN new_bills n USING (cust_no, cust_sequence)
WHERE o.cust_no IS NULL OR n.cust_no IS NULL
   OR linked_water_accounts IS DISTINCT FROM links OR billable_consumption IS DISTINCT FROM total
