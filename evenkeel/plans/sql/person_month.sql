SELECT *,
       greatest(basic_expense, 1200) AS protected_income,
       greatest(net_income - protected_income, 0)::DECIMAL(18, 2) AS capacity,
       100 * current_installment::DOUBLE / net_income::DOUBLE AS burden_pct,
       CASE WHEN 5 * current_installment > 3 * net_income::DECIMAL(28, 2) THEN 'acima de 60%'
            WHEN 5 * current_installment > 2 * net_income::DECIMAL(28, 2) THEN '40-60%'
            WHEN 5 * current_installment > net_income THEN '20-40%'
            ELSE '0-20%' END AS band
FROM ${consolidate_person_month}
