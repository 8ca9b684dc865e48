"""Readers for the input tables and for delivered CSV and JSON files."""
