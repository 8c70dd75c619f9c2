SELECT * EXCLUDE (age) FROM ranked_rows WHERE age = 1
