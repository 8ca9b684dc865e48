SELECT * FROM ${judged_debts} WHERE reason IS NOT NULL
