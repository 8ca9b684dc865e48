SELECT person_id, ref_month, department, max(net_income) AS net_income, max(basic_expense) AS basic_expense,
       sum(balance)::DECIMAL(28, 2) AS total_debt, sum(installment)::DECIMAL(28, 2) AS current_installment
FROM ${debt_fact}
GROUP BY ALL
