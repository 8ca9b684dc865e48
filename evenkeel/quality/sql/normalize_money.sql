SELECT column_name, raw_value, occurrences, ${money:raw_value} AS amount
FROM ${raw_values}
WHERE column_name IN ('net_income', 'basic_expense', 'balance', 'installment')
