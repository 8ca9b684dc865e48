SELECT ref_month, department,
       row_number() OVER (PARTITION BY ref_month, department ORDER BY shortfall DESC, person_id)::INTEGER
           AS priority_no,
       person_id, shortfall, capacity, current_installment, band
FROM (SELECT *, (current_installment - capacity)::DECIMAL(28, 2) AS shortfall FROM ${person_month})
WHERE shortfall > 0
QUALIFY priority_no <= 100
