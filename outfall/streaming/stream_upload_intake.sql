SELECT DISTINCT * EXCLUDE (line_id, received_at) FROM uploaded
