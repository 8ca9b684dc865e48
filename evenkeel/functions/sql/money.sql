-- An exact amount, cut off after the cents, or null.
list_transform([${dot_notation:$value}], lambda number:
    CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_extract(number, '^[^.]*(\.[0-9]{1,2})?') AS DECIMAL(18, 2)) END)[1]
