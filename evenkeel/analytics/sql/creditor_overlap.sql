WITH debtors AS (
    SELECT creditor, person_id, count(*) OVER (PARTITION BY creditor) AS people
    FROM ${admit_records} WHERE creditor <> '' GROUP BY creditor, person_id)
SELECT a.creditor AS creditor_a, b.creditor AS creditor_b, count(*) AS shared_people, a.people AS people_a,
       b.people AS people_b, count(*) / (a.people + b.people - count(*)) AS overlap_share
FROM debtors a JOIN debtors b ON a.person_id = b.person_id AND a.creditor < b.creditor
GROUP BY a.creditor, b.creditor, a.people, b.people
HAVING count(*) >= 5
