SELECT * FROM labelled_rows WHERE NOT on_ground AND coalesce(velocity >= 0, true)
