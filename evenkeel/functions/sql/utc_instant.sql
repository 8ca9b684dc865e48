-- An ISO-8601 instant as a UTC timestamp, or null.
CASE WHEN regexp_matches($value, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
     THEN make_timestamp(epoch_us(TRY_CAST($value AS TIMESTAMPTZ)))
     WHEN regexp_matches($value, '^\d{4}-\d\d-\d\d') THEN TRY_CAST($value AS TIMESTAMP) END
