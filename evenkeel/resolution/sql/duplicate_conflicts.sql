SELECT debt_id, count(*) AS occurrences, count(DISTINCT person_id) AS people, count(DISTINCT batch) AS batches,
       min(balance) AS min_balance, max(balance) AS max_balance,
       CASE WHEN count(DISTINCT person_id) > 1 THEN 'different_people'
            WHEN count(DISTINCT (balance, installment)) > 1 THEN 'different_amounts'
            WHEN count(DISTINCT (person_id, creditor, creditor_type, installment_count)) > 1 THEN 'different_details'
            ELSE 'identical' END AS conflict_kind
FROM ${clean_debts}
GROUP BY debt_id
HAVING count(debt_id) > 1
