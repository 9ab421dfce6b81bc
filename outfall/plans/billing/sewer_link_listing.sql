SELECT DISTINCT account_id, billing_cycle, category, service_address, city, state, zip, service_code, unit_type,
       own_water_account, sewer_only, billing_type, linked_water_accounts
FROM listed JOIN sewer_codes USING (cust_no, cust_sequence)
