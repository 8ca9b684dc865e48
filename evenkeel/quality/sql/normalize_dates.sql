SELECT raw_value, occurrences, ${calendar_date:raw_value} AS parsed_date
    FROM ${raw_values} WHERE column_name = 'ref_month'
