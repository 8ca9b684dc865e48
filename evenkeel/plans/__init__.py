"""The main pipeline: ingestion, staging, indicators, the stored layers and the report."""
