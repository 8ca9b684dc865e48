SELECT debt_id, person_id, creditor, installment, balance,
       lag(debt_id) OVER alike AS twin_debt_id, lag(balance) OVER alike AS twin_balance
FROM ${admit_records}
WHERE creditor <> '' AND installment > 0
WINDOW alike AS (PARTITION BY person_id, installment, upper(creditor) ORDER BY balance, debt_id)
QUALIFY balance <= twin_balance::DECIMAL(28, 2) * 1.01
