SELECT person_id, ref_month, department, net_income, protected_income, capacity FROM ${person_month}
