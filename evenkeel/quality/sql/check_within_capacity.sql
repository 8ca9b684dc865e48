SELECT *
FROM (SELECT person_id, ref_month, sum(allocated_installment) AS allocated_total, max(capacity) AS capacity
      FROM ${debt_proposal} GROUP BY ALL)
WHERE allocated_total NOT BETWEEN 0 AND capacity + 0.01
