SELECT table_name, column_name, sum(occurrences)::BIGINT AS row_count,
       sum(if(raw_value IS NULL, occurrences, 0))::BIGINT AS null_values,
       sum(if(regexp_full_match(raw_value, ' *'), occurrences, 0))::BIGINT AS blank_values,
       sum(if(regexp_matches(raw_value, '^ +[^ ]|[^ ] +$'), occurrences, 0))::BIGINT AS padded_values,
       count(raw_value) AS distinct_values, max(length(raw_value))::INTEGER AS max_length,
       first(raw_value ORDER BY occurrences DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
       max(if(raw_value IS NULL, 0, occurrences)) AS top_count
FROM ${raw_values}
GROUP BY ALL
