-- Every staged form with its quarantine reason, null if it has none.
SELECT *, CASE
    WHEN is_valid THEN NULL
    WHEN person_id IS NULL THEN 'servidor_id_ausente'
    WHEN ref_month IS NULL THEN 'mes_referencia_invalido'
    WHEN (net_income > 0) IS NOT TRUE THEN 'renda_invalida'
    ELSE 'despesa_basica_invalida' END AS reason
FROM ${stage_forms}
