SELECT a.* EXCLUDE (source_table, form, id, position), received_at
FROM accepted_records AS a
JOIN flat_messages ON id = delivery_id AND source_table = 'flat_messages' AND form = 'stamped'
