-- Every version of the raw debts.
SELECT * EXCLUDE (dataset, commit_id)
    FROM ${snapshot_commits} JOIN debt_history USING (commit_id) WHERE dataset = 'debts'
