SELECT lot_no, service_address || ', ' || city || ', ' || state || ' ' || zip AS mailing_line FROM premises
