SELECT person_id, ref_month, department, basic_expense, protected_income FROM ${person_month}
