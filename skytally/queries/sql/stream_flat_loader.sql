SELECT * EXCLUDE (received_at) FROM flat_rows
