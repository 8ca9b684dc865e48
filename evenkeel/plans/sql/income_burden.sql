SELECT person_id, ref_month, department, net_income, current_installment, burden_pct FROM ${person_month}
