WITH forms AS (SELECT * FROM ${stage_forms} WHERE person_id IS NOT NULL),
placed AS (
    SELECT batch, balance, CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN person_id NOT IN (SELECT person_id FROM forms) THEN 'no_form'
        WHEN person_id NOT IN (SELECT person_id FROM forms WHERE is_valid) THEN 'no_valid_form'
        WHEN person_id NOT IN (SELECT person_id
            FROM forms WHERE is_valid AND department IS NOT NULL) THEN 'no_department'
        ELSE 'reported' END AS disposition
    FROM ${judged_debts})
SELECT batch, disposition, count(*) AS debts, coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance
FROM placed
GROUP BY ALL
