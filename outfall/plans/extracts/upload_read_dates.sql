SELECT line_id, file_name,
       CASE WHEN regexp_full_match(typed, '\d{1,2}/\d{1,2}/\d{4}') AND typed NOT LIKE '%/0000'
            THEN try_strptime(typed, '%m/%d/%Y')::DATE END AS read_day
FROM (SELECT *, split_part(f[6], ' ', 1) AS typed FROM upload_fields)
