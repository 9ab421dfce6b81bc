SELECT lot_no, category, service_address, city, state, zip FROM premises
