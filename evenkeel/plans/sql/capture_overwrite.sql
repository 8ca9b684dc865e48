SELECT 0::BIGINT AS version_no, 'overwrite' AS write_mode, 0::BIGINT AS base_version, count(*) AS rows_written,
       count(*) AS snapshot_rows, true AS is_current
FROM raw_debts
WHERE batch = 'lote_01'
