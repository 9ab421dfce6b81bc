SELECT lot_no, misc_2 FROM lots WHERE upper(misc_2) LIKE '%FAM%'
