SELECT debt_id, person_id, ref_month, department, balance, total_debt, capacity, allocated_installment
FROM ${debt_proposal}
