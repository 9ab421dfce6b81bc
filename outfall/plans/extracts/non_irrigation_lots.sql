SELECT lot_no, misc_16 FROM lots WHERE upper(misc_16) NOT LIKE 'IRR%'
