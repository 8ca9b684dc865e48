WITH with_text AS (SELECT *, balance AS raw_balance FROM raw_debts),
admitted AS (WITH raw_debts AS (SELECT * FROM with_text) SELECT * FROM ${admit_records}),
compared AS (SELECT *, quantile_disc(balance, 0.5) OVER (PARTITION BY creditor_type) AS median_balance FROM admitted)
SELECT debt_id, person_id, creditor_type, raw_balance, balance, median_balance,
       if(balance > median_balance, 'high', 'low') AS direction
FROM compared
WHERE greatest(balance, median_balance) > 50 * least(balance, median_balance)::DECIMAL(28, 2)
