SELECT person_id, ref_month, department, burden_pct, band FROM ${person_month}
