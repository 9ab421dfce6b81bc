SELECT lot_no, city, state, zip FROM premises
