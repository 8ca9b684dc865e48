SELECT debt_id, source_file, batch, id_occurrences FROM ${stage_debts}
