WITH forms AS MATERIALIZED (SELECT *, (row_number() OVER ())::VARCHAR AS form_id FROM ${admit_forms}),
credited AS (
    SELECT ref_month, department, band, creditor_type, balance, installment,
           balance::DOUBLE * least(capacity::DOUBLE / total_debt::DOUBLE, 1) AS allocated_installment,
           unnest(['debts', 'forms']) AS dataset, unnest([debts.source_file, forms.source_file]) AS source_file,
           unnest([debt_id, form_id]) AS record
    FROM ${admit_records} debts JOIN forms USING (person_id)
    JOIN ${person_month} USING (person_id, ref_month, department))
SELECT ref_month, department, band, creditor_type, dataset, source_file, count(*) AS fact_rows,
       count(DISTINCT record) AS source_records, sum(balance) AS total_debt, sum(installment) AS current_installment,
       sum(allocated_installment) AS proposed_installment
FROM credited
GROUP BY ALL
