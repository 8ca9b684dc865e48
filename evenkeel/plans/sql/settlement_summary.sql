SELECT ref_month, department, band, creditor_type, count(DISTINCT person_id) AS people,
       sum(balance)::DECIMAL(28, 2) AS total_debt, sum(installment)::DECIMAL(28, 2) AS current_installment,
       sum(allocated_installment) AS proposed_installment, avg(burden_pct) AS avg_burden_pct
FROM ${debt_proposal}
GROUP BY ALL
