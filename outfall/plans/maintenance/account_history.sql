WITH states AS (
    SELECT cust_no, cust_sequence, NULL::TIMESTAMP AS valid_from,
           struct_pack(lot_no, billing_cycle, acct_status) AS held
    FROM accounts
    UNION
    SELECT cust_no, cust_sequence, changed_at,
           CASE WHEN change_type <> 'D' THEN struct_pack(lot_no, billing_cycle, acct_status) END
    FROM account_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY cust_no, cust_sequence, changed_at)
),
starts AS (
    SELECT *
    FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY cust_no, cust_sequence ORDER BY valid_from NULLS FIRST)
),
spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY cust_no, cust_sequence ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM starts
)
SELECT cust_no, cust_sequence,
       (row_number() OVER (PARTITION BY cust_no, cust_sequence ORDER BY valid_from NULLS FIRST))::INT AS version,
       held.lot_no, held.billing_cycle, held.acct_status, valid_from, valid_to
FROM spans
WHERE held IS NOT NULL
