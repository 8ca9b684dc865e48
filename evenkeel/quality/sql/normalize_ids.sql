SELECT *, nullif(trim(raw_value, ' '), '') AS clean_id FROM ${raw_values} WHERE column_name IN ('person_id', 'debt_id')
