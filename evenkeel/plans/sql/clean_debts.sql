SELECT *, (debt_id IS NOT NULL AND person_id IS NOT NULL AND balance > 0 AND installment >= 0
           AND creditor_type IN ('banco', 'cartao', 'varejo', 'servico_publico')) IS TRUE AS is_valid
FROM (
    SELECT * REPLACE (
        nullif(trim(debt_id, ' '), '') AS debt_id,
        nullif(trim(person_id, ' '), '') AS person_id,
        trim(creditor, ' ') AS creditor,
        regexp_replace(lower(trim(creditor_type, ' ')), '^cartão$', 'cartao') AS creditor_type,
        ${money:balance} AS balance,
        ${money:installment} AS installment,
        TRY_CAST(regexp_extract(installment_count, '^[+-]?[0-9]+$') AS INTEGER) AS installment_count)
    FROM raw_debts)
