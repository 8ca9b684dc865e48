SELECT debt_id, person_id, balance, ${utc_instant:captured_at} AS debt_at, first_form_at
FROM ${clean_debts}
LEFT JOIN (SELECT person_id, min(${utc_instant:captured_at}) AS first_form_at
    FROM ${stage_forms} WHERE is_valid GROUP BY ALL)
USING (person_id)
WHERE is_valid AND debt_at IS NOT NULL AND (first_form_at <= debt_at + INTERVAL 168 HOUR) IS NOT TRUE
