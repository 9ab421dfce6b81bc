SELECT cust_no, cust_sequence, change_id, changed_at, change_type = 'D' AS deleted,
       a.lot_no, a.billing_cycle, a.acct_status
FROM deciding_changes LEFT JOIN merged_accounts a USING (cust_no, cust_sequence)
