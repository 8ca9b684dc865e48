WITH records AS (
    SELECT 'forms' AS dataset, source_file, reason FROM ${judged_forms}
    UNION ALL SELECT 'debts', source_file, reason FROM ${judged_debts}),
weighed AS (
    SELECT *, count(reason) OVER (PARTITION BY dataset, source_file, reason) AS same_reason,
           avg((reason IS NOT NULL)::INTEGER) OVER (PARTITION BY dataset) AS overall_rate
    FROM records)
SELECT dataset, source_file, count(*) AS row_count, count(reason) AS rejected_rows,
       count(reason) / count(*) AS reject_rate, count(reason) / count(*) / nullif(max(overall_rate), 0)
           AS relative_rate,
       first(reason ORDER BY same_reason DESC, reason) AS top_reason
FROM weighed
GROUP BY dataset, source_file
