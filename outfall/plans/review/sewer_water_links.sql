SELECT s.cust_no, s.cust_sequence, w.account_id AS water_account_id, address_key,
       s.lot_no = w.lot_no AS same_lot, s.cust_no = w.cust_no AS same_customer, s.city_key = w.city_key AS same_city
FROM sewer_only s JOIN water w USING (address_key)
