WITH chosen AS (SELECT COLUMNS(* EXCLUDE (capacity, valid_forms))::VARCHAR FROM ${current_forms})
SELECT * FROM (WITH raw_forms AS (SELECT * FROM chosen) SELECT * FROM ${settlement_summary})
