SELECT * EXCLUDE (is_valid), count(*) OVER (PARTITION BY debt_id) AS id_occurrences, is_valid
FROM ${clean_debts}
