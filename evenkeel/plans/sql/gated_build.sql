WITH safe_forms AS MATERIALIZED (
    SELECT COLUMNS(*)::VARCHAR FROM ${current_forms} WHERE department IN ('FINANCAS', 'SAUDE', 'EDUCACAO')),
first_build AS (
    WITH raw_forms AS (SELECT * EXCLUDE (capacity, valid_forms) FROM safe_forms)
    SELECT layer_name, outcome, if(is_stored, row_count, 0) AS row_count FROM ${layer_verdicts})
SELECT 1 AS build_no, * FROM first_build
UNION ALL
SELECT 2, layer_name, later.outcome, if(later.is_stored, later.row_count, first_build.row_count)
FROM ${layer_verdicts} later JOIN first_build USING (layer_name)
