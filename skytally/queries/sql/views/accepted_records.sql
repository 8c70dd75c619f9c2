SELECT t.* EXCLUDE (missing_column, unfit_column)
FROM typed_records AS t
JOIN load_verdicts USING (source_table, form, id)
WHERE accepted
