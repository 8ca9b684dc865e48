-- For each version, the commits that make up its snapshot: those that no later overwrite has replaced.
SELECT v.dataset, v.version_no, v.write_mode, w.commit_id, w.version_no AS written_version
FROM capture_commits v JOIN capture_commits w ON w.dataset = v.dataset AND w.version_no <= v.version_no
WHERE NOT EXISTS (
    SELECT 1 FROM capture_commits o
    WHERE o.dataset = v.dataset AND o.write_mode = 'overwrite'
      AND o.version_no > w.version_no AND o.version_no <= v.version_no)
