WITH tested AS (
    SELECT reason AS first_reason,
           unnest(['servidor_id_ausente', 'mes_referencia_invalido', 'renda_invalida', 'despesa_basica_invalida'])
               AS rule,
           unnest([person_id IS NOT NULL, ref_month IS NOT NULL, net_income > 0, basic_expense >= 0]) AS met
    FROM ${judged_forms})
SELECT rule AS reason, count(*) FILTER (met IS NOT TRUE) AS failing_rows,
       count(*) FILTER (rule = first_reason) AS quarantined_rows
FROM tested
GROUP BY ALL
