SELECT person_id, ref_month, department, net_income, basic_expense, captured_at,
       greatest(net_income - greatest(basic_expense, 1200), 0)::DECIMAL(18, 2) AS capacity,
       count(*) OVER (PARTITION BY person_id) AS valid_forms
FROM ${stage_forms}
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY person_id
    ORDER BY ref_month DESC, captured_at DESC, net_income, basic_expense DESC, department NULLS LAST) = 1
