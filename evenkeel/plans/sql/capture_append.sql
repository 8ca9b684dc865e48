SELECT * REPLACE (false AS is_current) FROM ${capture_overwrite}
UNION ALL
SELECT 1, 'append', 0, count(*) FILTER (batch <> 'lote_01'), count(*), true FROM raw_debts
