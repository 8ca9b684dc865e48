WITH proposal AS (SELECT *, department AS own_department FROM ${debt_proposal}),
per_case AS (
    SELECT ref_month, department, band, creditor_type, person_id, count(*) AS debt_rows, sum(balance) AS balance,
           sum(installment) AS installment, sum(allocated_installment) AS allocated, max(burden_pct) AS burden_pct
    FROM proposal
    GROUP BY ref_month, person_id, own_department, CUBE (department, band, creditor_type))
SELECT ref_month, department, band, creditor_type, count(DISTINCT person_id) AS people,
       sum(balance)::DECIMAL(28, 2) AS total_debt, sum(installment)::DECIMAL(28, 2) AS current_installment,
       sum(allocated) AS proposed_installment, sum(burden_pct * debt_rows) / sum(debt_rows) AS avg_burden_pct,
       avg(burden_pct) AS person_avg_burden_pct
FROM per_case
GROUP BY ALL
