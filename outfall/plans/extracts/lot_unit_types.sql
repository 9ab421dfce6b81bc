SELECT lot_no, category, unit_type FROM premises
