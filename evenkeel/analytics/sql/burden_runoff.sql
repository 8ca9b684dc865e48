-- The burden changes only in months in which a debt ends, so only those and month 0 are tried.
WITH terms AS (
    SELECT fact.person_id, ref_month, department, if(installment_count >= 1, installment_count, NULL) AS term,
           sum(fact.installment) AS installment
    FROM ${debt_fact} fact JOIN ${admit_records} USING (debt_id)
    GROUP BY ALL),
tried AS (SELECT DISTINCT person_id, unnest([0, coalesce(term, 0)]) AS month_no FROM terms),
loads AS (
    SELECT person_id, ref_month, department, month_no, sum(if(term <= month_no, 0, installment)) AS running
    FROM terms JOIN tried USING (person_id)
    GROUP BY ALL)
SELECT c.person_id, c.ref_month, c.department, band,
       min(month_no) FILTER (running <= net_income::DECIMAL(28, 2) * 0.6) AS months_to_60,
       min(month_no) FILTER (running <= net_income::DECIMAL(28, 2) * 0.4) AS months_to_40,
       min(month_no) FILTER (running <= net_income::DECIMAL(28, 2) * 0.2) AS months_to_20
FROM ${person_month} c JOIN loads l
  ON c.person_id = l.person_id AND c.ref_month = l.ref_month AND c.department IS NOT DISTINCT FROM l.department
GROUP BY ALL
