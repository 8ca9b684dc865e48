SELECT debt_id, person_id, creditor_type, balance, installment, batch FROM ${admit_records}
