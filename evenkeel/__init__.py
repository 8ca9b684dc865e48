"""Debt affordability and settlement planning on Apache Spark."""

__version__ = "0.1.0"
