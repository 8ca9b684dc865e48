"""Data quality: declarative checks, profiling and reports on rejected records."""
