"""Catalog snapshots of a fleet: loading, de-duplication and scan report."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.model import CATALOG_TABLES, KEYS
from grantlens.sources.tables import read_table


@dataclass(frozen=True)
class Catalog:
    """The seven catalog exports of a fleet, one DataFrame each.

    Rows equal in a table's key columns are copies of one catalog row, so each
    table is de-duplicated on its key once, when the bundle is built.
    """

    roles: DataFrame
    members: DataFrame
    databases: DataFrame
    schemas: DataFrame
    relations: DataFrame
    functions: DataFrame
    default_acls: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], dedupe: bool = True) -> "Catalog":
        names = dict(zip([f.name for f in fields(cls)], CATALOG_TABLES))
        out = {}
        for attr, table in names.items():
            df = tables[table]
            out[attr] = df.dropDuplicates(KEYS[table]) if dedupe else df
        return cls(**out)

    @classmethod
    def load(cls, spark: SparkSession, base: str, dedupe: bool = True) -> "Catalog":
        """Read every catalog table under ``base`` with its declared schema."""
        return cls.from_tables({t: read_table(spark, base, t) for t in CATALOG_TABLES}, dedupe)

    def restricted(self, clusters: DataFrame, databases: DataFrame) -> "Catalog":
        """Only the roles of ``clusters(cluster_id)`` and the objects of ``databases(cluster_id, db_name)``.

        Both are applied before copies are removed and ACLs are parsed: the keys of the copies
        hold them, so the optimizer moves the joins below.
        """
        of_cluster, of_db = clusters.select("cluster_id").distinct(), databases.select("cluster_id", "db_name").distinct()
        return Catalog(**{f.name: getattr(self, f.name).join(of_cluster, "cluster_id", "left_semi") if f.name in ("roles", "members")
                          else getattr(self, f.name).join(of_db, ["cluster_id", "db_name"], "left_semi") for f in fields(self)})


def count_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows with their number of ``copies``.

    Distinct means equal in every column, arrays element by element and nulls equal.
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def scan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (cluster_id, table_name): rows read and distinct rows kept.

    Tables that have their ``copies`` counted already (:func:`count_copies`) are not grouped again.
    """
    parts = []
    for name, rows in tables.items():
        counted = rows if "copies" in rows.columns else count_copies(rows)
        parts.append(counted.groupBy("cluster_id").agg(
            F.sum("copies").cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
        ).withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("cluster_id", "table_name", "rows_read", "rows_kept")
