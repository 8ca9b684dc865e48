"""Table storage: versioned Parquet directories and scratch space on shared storage."""
