"""PySpark ETL with data quality gates for a motorcycle specification catalogue."""

__version__ = "0.1.0"
