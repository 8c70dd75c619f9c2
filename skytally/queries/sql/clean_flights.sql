SELECT * FROM labelled_rows
