WITH forms AS (SELECT *, length(concat(person_id, ref_month, department, net_income, basic_expense)) AS chars
    FROM raw_forms),
debts AS (
    SELECT *, length(concat(debt_id, person_id, creditor, creditor_type, balance, installment, installment_count))
        AS chars
    FROM raw_debts),
rejected AS (
    WITH raw_forms AS (SELECT * FROM forms), raw_debts AS (SELECT * FROM debts)
    SELECT 'forms' AS dataset, reason, source_file, chars FROM ${quarantine_forms}
    UNION ALL SELECT 'debts', reason, source_file, chars FROM ${quarantine_debts})
SELECT dataset, reason, source_file, count(*) AS row_count, sum(chars)::BIGINT AS text_chars FROM rejected GROUP BY ALL
