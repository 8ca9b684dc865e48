WITH corrected AS ${apply_corrections}
SELECT * FROM (WITH raw_debts AS (SELECT * FROM corrected) SELECT * FROM ${settlement_summary})
