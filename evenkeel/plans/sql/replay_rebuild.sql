WITH published AS ${replay_raw},
raw_forms AS (SELECT person_id, ref_month, department, net_income, basic_expense
    FROM published WHERE dataset = 'forms'),
raw_debts AS (
    SELECT debt_id, person_id, creditor, creditor_type, balance, installment, installment_count
    FROM published WHERE dataset = 'debts')
SELECT * FROM ${settlement_summary}
