"""Tallyhouse: a Spark sales data warehouse that builds a star schema and reports from accounting extracts."""

__version__ = "0.1.0"
