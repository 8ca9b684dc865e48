SELECT column_name,
       CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing'
            WHEN amount IS NULL AND parsed_date IS NULL THEN 'unreadable'
            WHEN length(rtrim(split_part(${dot_notation:raw_value}, '.', 2), '0')) > 2 THEN 'digits_cut'
            WHEN day(parsed_date) > 1 THEN 'mid_month'
            ELSE 'converted' END AS outcome,
       sum(occurrences)::BIGINT AS value_count, sum(amount::DECIMAL(28, 2) * occurrences)::DECIMAL(28, 2) AS amount
FROM (SELECT * FROM ${normalize_money} UNION ALL BY NAME SELECT 'ref_month' AS column_name, * FROM ${normalize_dates})
GROUP BY column_name, outcome
