SELECT dataset, version_no, person_id, ref_month, department, net_income, basic_expense, debt_id, creditor,
       creditor_type, balance, installment, installment_count, source_file, batch, captured_at
FROM ${written_rows}
JOIN (SELECT * FROM ${snapshot_commits} QUALIFY version_no = max(version_no) OVER (PARTITION BY dataset))
USING (dataset, commit_id)
