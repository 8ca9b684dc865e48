WITH names(layer_name) AS (
    VALUES ('stage_forms'), ('stage_debts'), ('quarantine_forms'), ('quarantine_debts'),
           ('debt_fact'), ('person_month'), ('debt_proposal')),
stored(layer_name, person_id, amount) AS (
    SELECT 'stage_forms', person_id, net_income FROM ${stage_forms}
    UNION ALL SELECT 'stage_debts', person_id, balance FROM ${stage_debts}
    UNION ALL SELECT 'quarantine_forms', person_id, net_income FROM ${quarantine_forms}
    UNION ALL SELECT 'quarantine_debts', person_id, balance FROM ${quarantine_debts}
    UNION ALL SELECT 'debt_fact', person_id, balance FROM ${debt_fact}
    UNION ALL SELECT 'person_month', person_id, total_debt FROM ${person_month}
    UNION ALL SELECT 'debt_proposal', person_id, balance FROM ${debt_proposal})
SELECT names.layer_name, count(stored.layer_name) AS row_count, count(DISTINCT person_id) AS people,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM names LEFT JOIN stored ON names.layer_name = stored.layer_name
GROUP BY ALL
UNION ALL
SELECT 'settlement_summary', count(*), coalesce(sum(people), 0)::BIGINT, coalesce(sum(total_debt), 0)::DECIMAL(28, 2)
FROM ${settlement_summary}
