"""Schema-enforced Parquet reads of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.model import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder or URI)."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no inference, no full scan)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Raise ValueError if the stored table lacks a declared column or has it with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(base, name)).schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields
             if f.name not in stored or stored[f.name].simpleString() != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} does not have: {', '.join(wrong)}")
