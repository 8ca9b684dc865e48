WITH raw_debts AS ${winning_corrections}
SELECT debt_id, correction_id, change_kind, sent_at, if(change_kind = 'replace', person_id, NULL) AS person_id,
       if(change_kind = 'replace', balance, NULL) AS balance,
       if(change_kind = 'replace', installment, NULL) AS installment, corrections
FROM ${clean_debts}
