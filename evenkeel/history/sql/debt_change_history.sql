WITH marked AS (
    SELECT *, (previous_version, person_id, creditor_type, balance, installment) IS DISTINCT FROM
              lag((version_no, person_id, creditor_type, balance, installment))
                  OVER (PARTITION BY debt_id ORDER BY version_no) AS starts_run
    FROM ${admitted_by_capture}),
runs AS (SELECT *, max(version_no) FILTER (starts_run) OVER (PARTITION BY debt_id ORDER BY version_no)
    AS from_version FROM marked)
SELECT debt_id, from_version, last(next_version ORDER BY version_no) AS to_version, count(*)::INTEGER AS captures,
       person_id, creditor_type, balance, installment
FROM runs
GROUP BY ALL
