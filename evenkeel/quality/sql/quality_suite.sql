WITH fact AS ${debt_fact}, cases AS ${person_month}, summary AS ${settlement_summary},
fixed_cases(raw_value, amount, day) AS (
    VALUES ('R$ 1.234,56', 1234.56, NULL), ('3800.50', 3800.50, NULL), ('sem renda', NULL, NULL),
           ('2026-08-01', NULL, DATE '2026-08-01'), ('01/08/2026', NULL, DATE '2026-08-01'),
           ('2026/08/01', NULL, DATE '2026-08-01'), ('2026-02-30', NULL, NULL)),
counts(check_name, violations) AS (
    SELECT 'debt_fact.debt_id.not_null', count(*) - count(debt_id) FROM fact
    UNION ALL SELECT 'debt_fact.debt_id.unique', count(*)
        FROM (SELECT debt_id FROM fact GROUP BY debt_id HAVING count(debt_id) > 1)
    UNION ALL SELECT 'debt_fact.person_id.not_null', count(*) - count(person_id) FROM fact
    UNION ALL SELECT 'debt_fact.person_id.relationships', count(person_id)
        FROM fact ANTI JOIN ${stage_forms} USING (person_id)
    UNION ALL SELECT 'debt_fact.ref_month.not_null', count(*) - count(ref_month) FROM fact
    UNION ALL SELECT 'debt_fact.creditor_type.accepted_values', count(DISTINCT creditor_type)
        FROM fact WHERE creditor_type NOT IN ('banco', 'cartao', 'varejo', 'servico_publico')
    UNION ALL SELECT 'person_month.person_id.not_null', count(*) - count(person_id) FROM cases
    UNION ALL SELECT 'person_month.person_id.unique', count(*)
        FROM (SELECT person_id FROM cases GROUP BY person_id HAVING count(person_id) > 1)
    UNION ALL SELECT 'person_month.band.accepted_values', count(DISTINCT band)
        FROM cases WHERE band NOT IN ('0-20%', '20-40%', '40-60%', 'acima de 60%')
    UNION ALL SELECT 'person_month.capacity.not_null', count(*) - count(capacity) FROM cases
    UNION ALL SELECT 'settlement_summary.ref_month.not_null', count(*) - count(ref_month) FROM summary
    UNION ALL SELECT 'settlement_summary.department.accepted_values', count(DISTINCT department)
        FROM summary WHERE department NOT IN ('FINANCAS', 'SAUDE', 'EDUCACAO')
    UNION ALL SELECT 'settlement_summary.proposed_installment.not_null', count(*) - count(proposed_installment)
        FROM summary
    UNION ALL SELECT 'within_capacity', count(*) FROM ${check_within_capacity}
    UNION ALL SELECT 'quarantine_leak', count(*) FROM fact JOIN ${quarantine_debts} USING (debt_id)
    UNION ALL SELECT 'conversions', count(*) FROM fixed_cases
        WHERE ${money:raw_value} IS DISTINCT FROM amount OR ${calendar_date:raw_value} IS DISTINCT FROM day)
SELECT *, violations = 0 AS passed FROM counts
