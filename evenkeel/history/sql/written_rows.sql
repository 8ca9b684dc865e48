-- The rows of both histories, committed or not.
SELECT 'forms' AS dataset, * FROM form_history UNION ALL BY NAME SELECT 'debts' AS dataset, * FROM debt_history
