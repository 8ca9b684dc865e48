-- Every staged debt with its quarantine reason, null if it has none.
SELECT *, CASE
    WHEN debt_id IS NULL THEN 'divida_id_ausente'
    WHEN person_id IS NULL THEN 'servidor_id_ausente'
    WHEN id_occurrences > 1 THEN 'divida_id_duplicado'
    WHEN (balance > 0) IS NOT TRUE THEN 'saldo_invalido'
    WHEN (installment >= 0) IS NOT TRUE THEN 'parcela_invalida'
    WHEN NOT is_valid THEN 'tipo_credor_invalido' END AS reason
FROM ${stage_debts}
