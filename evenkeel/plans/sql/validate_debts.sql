WITH tested AS (
    SELECT reason AS first_reason,
           unnest(['divida_id_ausente', 'servidor_id_ausente', 'divida_id_duplicado', 'saldo_invalido',
                   'parcela_invalida', 'tipo_credor_invalido']) AS rule,
           unnest([debt_id IS NOT NULL, person_id IS NOT NULL, id_occurrences = 1, balance > 0, installment >= 0,
                   creditor_type IN ('banco', 'cartao', 'varejo', 'servico_publico')]) AS met
    FROM ${judged_debts})
SELECT rule AS reason, count(*) FILTER (met IS NOT TRUE) AS failing_rows,
       count(*) FILTER (rule = first_reason) AS quarantined_rows
FROM tested
GROUP BY ALL
