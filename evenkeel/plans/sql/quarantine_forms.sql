SELECT * FROM ${judged_forms} WHERE reason IS NOT NULL
