SELECT * EXCLUDE (id_occurrences, is_valid, reason) FROM ${judged_debts} WHERE reason IS NULL
