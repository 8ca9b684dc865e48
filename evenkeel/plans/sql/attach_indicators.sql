WITH fact AS MATERIALIZED ${debt_fact}
SELECT fact.*, total_debt, capacity, burden_pct, band
FROM fact JOIN ${person_month} USING (person_id, ref_month, department)
