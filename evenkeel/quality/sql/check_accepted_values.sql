WITH outside(layer_name, column_name, bad_value) AS (
    SELECT 'stage_debts', 'creditor_type', creditor_type FROM ${clean_debts}
        WHERE creditor_type NOT IN ('banco', 'cartao', 'varejo', 'servico_publico')
    UNION ALL SELECT 'stage_forms', 'department', department FROM ${stage_forms}
        WHERE department NOT IN ('FINANCAS', 'SAUDE', 'EDUCACAO')
    UNION ALL SELECT 'settlement_summary', 'department', department FROM ${settlement_summary}
        WHERE department NOT IN ('FINANCAS', 'SAUDE', 'EDUCACAO')
    UNION ALL SELECT 'person_month', 'band', band FROM ${person_month}
        WHERE band NOT IN ('0-20%', '20-40%', '40-60%', 'acima de 60%'))
SELECT *, count(*) AS occurrences FROM outside GROUP BY ALL
