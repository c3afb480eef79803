"""Runnable jobs: each takes ``(spark, base)`` where ``base`` is the folder (or URI)
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
