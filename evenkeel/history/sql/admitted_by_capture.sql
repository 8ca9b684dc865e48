WITH raw_debts AS (SELECT * FROM ${debt_snapshots} JOIN ${complete_captures} USING (version_no))
SELECT * FROM ${clean_debts} QUALIFY count(*) OVER (PARTITION BY version_no, debt_id) = 1 AND is_valid
