"""Ingestion, data quality and basket analytics for grocery orders on Apache Spark."""

__version__ = "0.1.0"
