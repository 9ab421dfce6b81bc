SELECT * EXCLUDE (is_sewer, is_water) FROM rate_rows WHERE is_sewer
