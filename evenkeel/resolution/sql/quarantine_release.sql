WITH corrected AS ${apply_corrections},
later AS (WITH raw_debts AS (SELECT * FROM corrected) SELECT * FROM ${debt_statuses})
SELECT debt_id, coalesce(earlier.status, 'absent') AS status_before, coalesce(later.status, 'absent') AS status_after,
       (coalesce(later.admitted, 0) - coalesce(earlier.admitted, 0))::DECIMAL(18, 2) AS admitted_balance_change
FROM ${debt_statuses} earlier FULL JOIN later USING (debt_id)
WHERE status_before <> status_after
