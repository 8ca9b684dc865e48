-- How often each value, null included, occurs in each raw column.
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'raw_forms' AS table_name, * FROM raw_forms UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_debts', * FROM raw_debts UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*))))
GROUP BY ALL
