WITH wider_rows AS (
    SELECT cust_no, cust_sequence, account_id, address_key,
           left(upper(service_code), 2) IN ('SF', 'SW') AS is_sewer,
           left(upper(service_code), 2) IN ('WF', 'WB', 'WX') AND account_id IS NOT NULL
               AND upper(misc_16) NOT LIKE 'IRR%' AND upper(misc_16) NOT LIKE 'FIRE%' AS is_water,
           CASE WHEN left(upper(category), 3) IN ('COM', 'IND', 'INS', 'PUB') THEN 'MONTHLY FLOW'
                WHEN upper(category) LIKE '%FAM%' OR upper(category) LIKE '%MIXED%' THEN 'WINTER AVERAGE'
           END AS billing_type
    FROM account_rows JOIN service_rates USING (cust_no, cust_sequence) JOIN premises USING (lot_no)
    WHERE upper(rtrim(acct_status, ' ')) IN ('ACTIVE', 'SUSPENDED') AND billing_cycle BETWEEN 4 AND 7
      AND rate_final_date IS NULL
),
wider_water AS (SELECT * FROM wider_rows WHERE is_water),
wider_bills AS (
    SELECT DISTINCT cust_no, cust_sequence, billing_type,
           (SELECT string_agg(DISTINCT w.account_id, ', ' ORDER BY w.account_id)
            FROM wider_water w WHERE w.address_key = s.address_key) AS links,
           (SELECT sum(amount) FROM wider_water w JOIN amounts USING (cust_no, cust_sequence)
            WHERE w.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS consumption
    FROM wider_rows s ANTI JOIN wider_water USING (account_id)
    WHERE is_sewer
)
SELECT cust_no, cust_sequence,
       CASE WHEN o.cust_no IS NULL THEN 'ADDED' WHEN n.cust_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
       o.billing_type AS old_billing_type, n.billing_type AS new_billing_type,
       o.linked_water_accounts AS old_links, n.links AS new_links,
       o.billable_consumption AS old_consumption, n.consumption AS new_consumption
FROM bills o FULL JOIN wider_bills n USING (cust_no, cust_sequence)
WHERE change_kind <> 'CHANGED' OR old_billing_type IS DISTINCT FROM new_billing_type
   OR old_links IS DISTINCT FROM new_links OR old_consumption IS DISTINCT FROM new_consumption
