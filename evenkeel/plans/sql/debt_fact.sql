SELECT debt_id, person_id, ref_month, department, creditor, creditor_type, balance, installment,
       net_income, basic_expense
FROM ${admit_records} JOIN ${stage_forms} USING (person_id)
WHERE is_valid
