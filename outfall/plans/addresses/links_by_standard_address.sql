WITH old_links AS (
    SELECT s.cust_no, s.cust_sequence, w.account_id FROM sewer_only s JOIN water w USING (address_key)
),
new_links AS (
    SELECT s.cust_no, s.cust_sequence, w.account_id
    FROM (FROM sewer_only JOIN standard USING (lot_no)) s
    JOIN (FROM water JOIN standard USING (lot_no)) w USING (standard_address, standard_city, zip5)
)
SELECT cust_no, cust_sequence, billing_type,
       (SELECT string_agg(l.account_id, ', ' ORDER BY l.account_id) FROM new_links l
        WHERE l.cust_no = s.cust_no AND l.cust_sequence = s.cust_sequence) AS linked_water_accounts,
       (SELECT sum(amount)
        FROM new_links l JOIN (FROM water_rows JOIN amounts USING (cust_no, cust_sequence)) USING (account_id)
        WHERE l.cust_no = s.cust_no AND l.cust_sequence = s.cust_sequence
          AND measure = s.billing_type)::DECIMAL(28, 4) AS billable_consumption,
       (SELECT count(*) FROM (FROM new_links EXCEPT FROM old_links) l
        WHERE l.cust_no = s.cust_no AND l.cust_sequence = s.cust_sequence) AS gained,
       (SELECT count(*) FROM (FROM old_links EXCEPT FROM new_links) l
        WHERE l.cust_no = s.cust_no AND l.cust_sequence = s.cust_sequence) AS lost
FROM sewer_only s
