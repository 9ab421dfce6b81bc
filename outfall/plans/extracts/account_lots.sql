SELECT cust_no, cust_sequence, lot_no, service_address, city, category FROM accounts JOIN premises USING (lot_no)
