SELECT * EXCLUDE (version_no, write_mode)
FROM ${debt_snapshots}
WHERE version_no = (SELECT max(version_no) FROM capture_commits WHERE dataset = 'debts')
