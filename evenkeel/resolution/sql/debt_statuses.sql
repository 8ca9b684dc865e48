-- The status of each debt ID, and its balance if it is admitted.
SELECT DISTINCT debt_id, if(id_occurrences > 1, 'divida_id_duplicado', coalesce(reason, 'admitted')) AS status,
       if(reason IS NULL, balance, 0) AS admitted
FROM ${judged_debts}
WHERE debt_id IS NOT NULL
