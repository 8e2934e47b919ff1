"""Retail analytics on Spark: from invoice lines to churn risk, anomalies and a weekly report."""

__version__ = "0.1.0"
