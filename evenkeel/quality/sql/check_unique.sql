WITH ids(layer_name, column_name, id_value) AS (
    SELECT 'stage_forms', 'person_id', person_id FROM ${stage_forms}
    UNION ALL SELECT 'stage_debts', 'debt_id', debt_id FROM ${clean_debts}
    UNION ALL SELECT 'debt_fact', 'debt_id', debt_id FROM ${debt_fact}
    UNION ALL SELECT 'person_month', 'person_id', person_id FROM ${person_month})
SELECT *, count(id_value) AS occurrences FROM ids GROUP BY ALL HAVING occurrences > 1
