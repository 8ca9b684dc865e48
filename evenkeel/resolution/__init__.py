"""Resolution of quarantined records: corrections, resubmitted forms, duplicates and ambiguous identities."""
