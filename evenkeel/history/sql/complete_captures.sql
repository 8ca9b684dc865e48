SELECT version_no, lag(version_no) OVER (ORDER BY version_no) AS previous_version,
       lead(version_no) OVER (ORDER BY version_no) AS next_version
FROM capture_commits
WHERE dataset = 'debts' AND write_mode = 'append'
