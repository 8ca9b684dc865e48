SELECT * EXCLUDE (is_valid) FROM ${stage_forms} WHERE is_valid
