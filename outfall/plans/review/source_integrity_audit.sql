WITH known AS (SELECT DISTINCT cust_no, cust_sequence, true AS is_known FROM accounts),
counts AS (
    SELECT 'accounts' AS table_name, count(*) AS rows_checked, MAP {
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)),
        'wide_id': count(*) - count(account_id),
        'unknown_lot': (SELECT count(*) FROM accounts ANTI JOIN lots USING (lot_no)),
        'no_rate': (SELECT count(*) FROM accounts ANTI JOIN service_rates USING (cust_no, cust_sequence))
    } AS failed
    FROM account_rows
    UNION ALL
    SELECT 'service_rates', count(*), MAP {
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_rates)),
        'unknown_account': count(*) - count(is_known)
    }
    FROM service_rates LEFT JOIN known USING (cust_no, cust_sequence)
    UNION ALL
    SELECT 'lots', count(*), MAP {
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lots)),
        'null_address': count(*) - count(service_address),
        'empty_address': count(*) FILTER (service_address = ''),
        'no_marker': count(*) - count(misc_16),
        'unclassified': count(*) - count(unit_type)
    }
    FROM premises
    UNION ALL
    SELECT 'winter_averages', count(*), MAP {
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM winter_averages)),
        'unknown_account': count(*) - count(is_known),
        'null_value': count(*) - count(winter_average),
        'negative_value': count(*) FILTER (winter_average < 0),
        'null_date': count(*) - count(effective_date)
    }
    FROM winter_averages LEFT JOIN known USING (cust_no, cust_sequence)
    UNION ALL
    SELECT 'meter_reads', count(*), MAP {
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_reads)),
        'unknown_account': count(*) - count(is_known),
        'null_value': count(*) - count(consumption),
        'negative_value': count(*) FILTER (consumption < 0),
        'null_date': count(*) - count(read_dt),
        'bad_period': count(*) - count(*) FILTER (reading_period BETWEEN 1 AND 12)
    }
    FROM meter_reads LEFT JOIN known USING (cust_no, cust_sequence)
)
SELECT table_name, unnest(map_keys(failed)) AS rule_name, rows_checked, unnest(map_values(failed)) AS rows_failed
FROM counts
