WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY person_id ORDER BY balance DESC, debt_id) AS size_rank,
           row_number() OVER (PARTITION BY debt_id, ref_month, department) AS copy_no
    FROM ${debt_proposal})
SELECT person_id, ref_month, department, capacity, total_debt, band,
       least(capacity, total_debt)::DECIMAL(18, 2) AS proposal, count(DISTINCT debt_id) AS debts,
       sum(if(creditor_type = 'banco', balance, 0))::DECIMAL(28, 2) AS banco_debt,
       sum(if(creditor_type = 'cartao', balance, 0))::DECIMAL(28, 2) AS cartao_debt,
       sum(if(creditor_type = 'varejo', balance, 0))::DECIMAL(28, 2) AS varejo_debt,
       sum(if(creditor_type = 'servico_publico', balance, 0))::DECIMAL(28, 2) AS servico_publico_debt,
       list(debt_id ORDER BY size_rank) FILTER (size_rank <= 5 AND copy_no = 1) AS largest_debts
FROM ranked
GROUP BY ALL
