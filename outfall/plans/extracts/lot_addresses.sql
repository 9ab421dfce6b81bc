SELECT lot_no, service_address, address_key FROM premises
