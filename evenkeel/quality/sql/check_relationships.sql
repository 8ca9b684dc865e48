SELECT debt_id, person_id, creditor, balance, source_file
FROM ${clean_debts} ANTI JOIN ${stage_forms} USING (person_id)
WHERE person_id IS NOT NULL
