-- A real day in one of the three accepted spellings, or null.
TRY_CAST(CASE
    WHEN $value LIKE '%0000%' THEN NULL
    WHEN regexp_full_match($value, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN replace($value, '/', '-')
    WHEN regexp_full_match($value, '\d\d/\d\d/\d{4}') THEN concat_ws('-', $value[7:10], $value[4:5], $value[1:2])
END AS DATE)
