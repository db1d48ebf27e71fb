"""Security-alert ingestion, scoring and triage analytics on Apache Spark."""

__version__ = "0.2.0"
