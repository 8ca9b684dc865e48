SELECT ref_month, creditor, creditor_type, count(DISTINCT person_id) AS people, count(DISTINCT debt_id) AS debts,
       sum(balance)::DECIMAL(28, 2) AS total_debt, sum(installment)::DECIMAL(28, 2) AS current_installment,
       sum(allocated_installment) AS proposed_installment,
       sum(if(capacity = 0, balance, 0))::DECIMAL(28, 2) AS unpayable_debt,
       sum(allocated_installment) / nullif(sum(installment), 0) AS coverage,
       sum(balance)::DOUBLE / sum(sum(balance)) OVER (PARTITION BY ref_month) AS debt_share
FROM ${debt_proposal}
GROUP BY ref_month, creditor, creditor_type
