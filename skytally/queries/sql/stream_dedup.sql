SELECT * EXCLUDE (is_first) FROM envelope_rows WHERE is_first
