"""Subscription retention analytics on PySpark: ETL, validation, reports, streaming and churn ML."""

__version__ = "0.1.0"
