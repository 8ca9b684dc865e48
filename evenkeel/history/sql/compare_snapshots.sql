WITH last_two AS (SELECT version_no FROM capture_commits WHERE dataset = 'debts' ORDER BY version_no DESC LIMIT 2)
SELECT if(version_no = max(version_no) OVER (), 'current', 'previous') AS snapshot_role, version_no,
       count(source_file) AS row_count, count(*) FILTER (debt_id = 'REC-TIME-TRAVEL') AS marker_rows
FROM last_two LEFT JOIN ${debt_snapshots} USING (version_no)
GROUP BY version_no
QUALIFY count(*) OVER () = 2
