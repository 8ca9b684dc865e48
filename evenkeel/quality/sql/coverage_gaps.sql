WITH filed AS (SELECT person_id, count(*) AS forms, count(*) FILTER (is_valid) AS valid_forms
    FROM ${stage_forms} GROUP BY ALL),
owed AS (
    SELECT person_id, count(*) AS debts, count(*) FILTER (reason IS NULL) AS admitted_debts,
           (sum(balance) FILTER (reason IS NULL))::DECIMAL(28, 2) AS admitted_balance
    FROM ${judged_debts} GROUP BY ALL),
people AS (SELECT * FROM filed FULL JOIN owed USING (person_id) WHERE person_id IS NOT NULL)
SELECT person_id,
       CASE WHEN forms IS NULL THEN 'no_form' WHEN valid_forms = 0 THEN 'no_valid_form'
            WHEN debts IS NULL THEN 'no_debt' ELSE 'no_admitted_debt' END AS gap,
       coalesce(COLUMNS(* EXCLUDE (person_id)), 0)
FROM people
WHERE person_id NOT IN (SELECT person_id FROM ${debt_fact})
