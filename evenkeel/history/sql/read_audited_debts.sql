SELECT * EXCLUDE (version_no, write_mode) FROM ${debt_snapshots} WHERE version_no = 6
