WITH winners AS ${winning_corrections}
SELECT debt_id, person_id, creditor, creditor_type, balance, installment, installment_count, correction_id
FROM (
    SELECT * FROM raw_debts ANTI JOIN winners ON trim(raw_debts.debt_id, ' ') = target_id
    UNION ALL BY NAME SELECT * FROM winners WHERE change_kind = 'replace')
