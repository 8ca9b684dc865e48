SELECT *, (person_id IS NOT NULL AND ref_month IS NOT NULL AND net_income > 0 AND basic_expense >= 0) IS TRUE
    AS is_valid
FROM (
    SELECT * REPLACE (
        nullif(trim(person_id, ' '), '') AS person_id,
        ${calendar_date:ref_month} AS ref_month,
        ${folded_name:department} AS department,
        ${money:net_income} AS net_income,
        ${money:basic_expense} AS basic_expense)
    FROM raw_forms)
