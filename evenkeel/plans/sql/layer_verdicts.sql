-- Each layer of one gated build, with its rows if it is written and its outcome.
WITH failures AS (
    SELECT DISTINCT CASE check_name WHEN 'quarantine_leak' THEN 'debt_fact' WHEN 'within_capacity' THEN 'debt_proposal'
                                    ELSE split_part(check_name, '.', 1) END AS layer_name
    FROM ${quality_suite} WHERE NOT passed),
layers AS (
    SELECT layer_name, row_count, layer_name IN (SELECT layer_name FROM failures) AS fails,
           list_position(['debt_fact', 'person_month', 'debt_proposal', 'settlement_summary'], layer_name) AS step
    FROM ${materialize_layers})
SELECT layer_name, row_count,
       CASE WHEN step > min(step) FILTER (fails) OVER () THEN 'skipped' WHEN fails
           THEN 'failed' ELSE 'passed' END AS outcome,
       outcome = 'passed' OR (outcome = 'failed' AND layer_name <> 'settlement_summary') AS is_stored
FROM layers
