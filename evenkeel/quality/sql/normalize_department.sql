SELECT raw_value, occurrences, ${folded_name:raw_value} AS department
    FROM ${raw_values} WHERE column_name = 'department'
