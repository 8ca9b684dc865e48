WITH running AS (
    SELECT person_id, captured_at AS breached_at, (sum(installment) OVER so_far)::DECIMAL(28, 2)
        AS installment_at_breach,
           count(*) OVER so_far AS debts_at_breach,
           (sum(installment) OVER (PARTITION BY person_id))::DECIMAL(28, 2) AS current_installment
    FROM ${admit_records}
    WINDOW so_far AS (PARTITION BY person_id ORDER BY captured_at))
SELECT person_id, capacity, breached_at, installment_at_breach, debts_at_breach, current_installment
FROM running JOIN ${current_forms} USING (person_id)
WHERE installment_at_breach > capacity
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY breached_at) = 1
