SELECT row_number() OVER (ORDER BY billing_cycle, unit_type NULLS FIRST, account_id NULLS FIRST, service_code,
                                   service_address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                                   zip NULLS FIRST, category NULLS FIRST) AS line_no,
       *
FROM report
