"""A movie ratings data warehouse on Spark: ingestion, data quality checks, analytics and recommendations."""

__version__ = "0.1.0"
