SELECT * EXCLUDE (month_no) FROM monthly
