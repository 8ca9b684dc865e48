"""Spark source and sink for WARC web archives (ISO 28500)."""
