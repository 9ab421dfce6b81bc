SELECT * FROM report
UNION
SELECT account_id, billing_cycle, category, service_address, city, state, zip, service_code, unit_type,
       own_water_account, sewer_only, billing_type, linked_water_accounts, billable_consumption
FROM own_bills JOIN sewer_codes USING (cust_no, cust_sequence)
