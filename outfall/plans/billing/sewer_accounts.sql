SELECT account_id, billing_cycle, service_code, service_address, address_key, city, state, zip, category
FROM sewer_rows
