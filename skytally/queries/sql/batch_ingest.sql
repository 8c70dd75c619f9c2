SELECT * EXCLUDE (poll_id) FROM batch_rows
