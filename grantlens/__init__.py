"""grantlens: fleet-wide database access, reconciliation and activity analytics on Spark.

Every operator is a function from DataFrames to DataFrames built on the public
PySpark DataFrame, SQL and Structured Streaming APIs.  The ``jobs`` package wires
operators to tables stored as Parquet under one base folder.
"""

__all__ = ["session", "model"]
