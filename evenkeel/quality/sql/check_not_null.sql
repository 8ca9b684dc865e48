WITH gaps AS (
    SELECT 'stage_forms' AS layer_name,
           unnest(['person_id', 'ref_month', 'department', 'net_income', 'basic_expense']) AS column_name,
           unnest([person_id, ref_month::VARCHAR, department, net_income::VARCHAR, basic_expense::VARCHAR]) AS cell,
           NULL::VARCHAR AS debt_id, person_id, source_file
    FROM ${stage_forms}
    UNION ALL
    SELECT 'stage_debts', unnest(['debt_id', 'person_id', 'creditor_type', 'balance', 'installment']),
           unnest([debt_id, person_id, creditor_type, balance::VARCHAR, installment::VARCHAR]),
           debt_id, person_id, source_file
    FROM ${clean_debts})
SELECT * EXCLUDE (cell) FROM gaps WHERE cell IS NULL
