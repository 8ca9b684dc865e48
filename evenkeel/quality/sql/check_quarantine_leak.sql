WITH first_batch AS (SELECT * FROM raw_debts WHERE batch = 'lote_01'),
stale AS (WITH raw_debts AS (SELECT * FROM first_batch) SELECT * FROM ${debt_fact}),
facts AS (SELECT 'current' AS fact_state, * FROM ${debt_fact} UNION ALL SELECT 'stale', * FROM stale)
SELECT fact_state, debt_id, facts.person_id, ref_month, reason FROM facts JOIN ${quarantine_debts} USING (debt_id)
