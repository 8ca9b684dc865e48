WITH latest AS (SELECT * FROM ${snapshot_history} WHERE dataset = 'debts' AND is_current),
previous AS (
    SELECT max(version_no) FROM capture_commits
    WHERE dataset = 'debts' AND version_no < (SELECT base_version FROM latest))
SELECT debt_id, person_id, creditor, creditor_type, balance, installment, installment_count,
       count(*) FILTER (version_no = (SELECT * FROM previous)) AS previous_rows,
       count(*) FILTER (version_no = (SELECT version_no FROM latest)) AS current_rows
FROM ${debt_snapshots}
GROUP BY ALL
HAVING previous_rows <> current_rows
