SELECT * FROM standard
