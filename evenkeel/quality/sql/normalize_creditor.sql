SELECT column_name, raw_value, occurrences,
       if(column_name = 'creditor', trim(raw_value, ' '),
          regexp_replace(lower(trim(raw_value, ' ')), '^cartão$', 'cartao')) AS clean_value
FROM ${raw_values}
WHERE column_name IN ('creditor', 'creditor_type')
