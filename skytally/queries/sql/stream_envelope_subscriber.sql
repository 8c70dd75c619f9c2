SELECT * EXCLUDE (is_first) FROM envelope_rows
