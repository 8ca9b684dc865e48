WITH first_batch AS (SELECT * FROM raw_debts WHERE batch = 'lote_01'),
earlier AS (WITH raw_debts AS (SELECT * FROM first_batch) SELECT * FROM ${person_month}),
later AS ${person_month}
SELECT coalesce(a.person_id, b.person_id) AS person_id, coalesce(a.ref_month, b.ref_month) AS ref_month,
       coalesce(a.department, b.department) AS department,
       CASE WHEN a.person_id IS NULL THEN 'insert' WHEN b.person_id IS NULL
           THEN 'delete' ELSE 'update' END AS change_kind,
       a.total_debt AS old_total_debt, b.total_debt AS new_total_debt,
       a.current_installment AS old_installment, b.current_installment AS new_installment,
       a.band AS old_band, b.band AS new_band
FROM earlier a FULL JOIN later b
  ON a.person_id = b.person_id AND a.ref_month = b.ref_month AND a.department IS NOT DISTINCT FROM b.department
WHERE a.total_debt IS DISTINCT FROM b.total_debt OR a.current_installment IS DISTINCT FROM b.current_installment
