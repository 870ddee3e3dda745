"""Connection-log ingestion, lake maintenance and traffic analytics on PySpark."""

__version__ = "0.1.0"
