SELECT raw_value, occurrences, TRY_CAST(regexp_extract(raw_value, '^[+-]?[0-9]+$') AS INTEGER) AS installment_count
FROM ${raw_values}
WHERE column_name = 'installment_count'
