"""Structured Streaming versions of the monitoring jobs.

Each job reads its table as a stream of Parquet files, keeps its progress and
state in a checkpoint folder, and maintains sink tables that can be read as
ordinary DataFrames.  Stopping a job and starting it again on the same
checkpoint continues where it stopped without counting anything twice.
"""
