SELECT dataset, version_no, c.write_mode, committed_at, min(written_version) AS base_version,
       count(source_file) FILTER (s.commit_id = c.commit_id) AS rows_written, count(source_file) AS snapshot_rows,
       version_no = max(version_no) OVER (PARTITION BY dataset) AS is_current
FROM (SELECT * FROM ${snapshot_commits} LEFT JOIN ${written_rows} USING (dataset, commit_id)) s
JOIN capture_commits c USING (dataset, version_no)
WHERE dataset IN ('forms', 'debts')
GROUP BY dataset, version_no, c.write_mode, committed_at
