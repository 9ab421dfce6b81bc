SELECT j.line_id, status, u.* EXCLUDE (line_id, received_at)
FROM judged j LEFT JOIN uploaded u ON u.line_id = j.line_id
