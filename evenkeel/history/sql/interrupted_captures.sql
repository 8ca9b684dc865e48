WITH written AS ${written_rows},
findings AS (
    SELECT DISTINCT dataset, commit_id, 'uncommitted_write' AS problem, NULL::BIGINT AS version_no
    FROM written ANTI JOIN capture_commits USING (dataset, commit_id)
    UNION ALL
    SELECT dataset, commit_id, 'missing_append', version_no FROM capture_commits WHERE dataset = 'debts'
    QUALIFY write_mode = 'overwrite' AND lead(write_mode, 1, 'overwrite') OVER (ORDER BY version_no) = 'overwrite')
SELECT findings.*, count(source_file) AS row_count, count(DISTINCT source_file) AS source_files
FROM findings LEFT JOIN written USING (dataset, commit_id)
GROUP BY ALL
