-- IDs and departments are prefixed with their version, which keeps the versions apart in a single summary.
WITH pairs AS (
    SELECT d.version_no AS debts_version, max(f.version_no) AS forms_version, d.version_no || ':' AS prefix
    FROM capture_commits d JOIN capture_commits f ON f.committed_at <= d.committed_at
    WHERE d.dataset = 'debts' AND f.dataset = 'forms'
    GROUP BY d.version_no),
raw_forms AS (
    SELECT prefix || nullif(trim(person_id, ' '), '') AS person_id, ref_month,
           prefix || trim(department, ' ') AS department, net_income, basic_expense
    FROM pairs JOIN ${snapshot_commits} ON dataset = 'forms' AND version_no = forms_version
    JOIN form_history USING (commit_id)),
raw_debts AS (
    SELECT prefix || nullif(trim(debt_id, ' '), '') AS debt_id, prefix || nullif(trim(person_id, ' '), '') AS person_id,
           creditor, creditor_type, balance, installment, installment_count
    FROM pairs JOIN ${debt_snapshots} ON version_no = debts_version)
SELECT debts_version, forms_version, summary.* REPLACE (substr(department, length(prefix) + 1) AS department)
FROM ${settlement_summary} summary JOIN pairs ON starts_with(department, prefix)
