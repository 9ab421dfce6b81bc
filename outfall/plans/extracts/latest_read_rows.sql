SELECT * FROM latest_rows
