"""Versioned loads of catalog tables, and loading dated JSON exports.

Every load appends its rows under its own name and then, in one small table, the
clusters that it brought.  A reader takes each cluster's newest load, so a
reloaded cluster keeps no older rows, even in a table that is now empty for it; a
load that broke off half way is never seen.  Tables are partitioned by cluster, so a
reader of one cluster opens its files alone.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.model import CATALOG_TABLES, KEYS, SCHEMAS
from grantlens.session import materialize
from grantlens.sources.catalog import Catalog
from grantlens.sources.tables import table_path

# The lists of an export and the fields of their entries.
EXPORT_LISTS = {
    "roles": "oid bigint, name string, login boolean, super boolean, inherit boolean",
    "members": "member bigint, parent bigint, inherit_option boolean",
    "relations": "db string, oid bigint, schema string, name string, kind string, owner bigint, acl array<string>",
}

# Rows of a cluster that one task writes.
PIECE_ROWS = 1_000_000


def write_load(tables: dict[str, DataFrame], clusters: DataFrame, out_base: str) -> None:
    """Append one load; ``clusters`` holds ``cluster_id, taken_ts, export_id`` of all clusters it brings."""
    load = uuid.uuid4().hex
    for name, rows in tables.items():
        # Opening files takes most of the time, so the clusters are dealt to all cores, however small the table;
        # each has one file, a very large one as many as it has pieces.
        large = rows.groupBy("cluster_id").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("pieces")).where("pieces > 1")
        piece = F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("pieces")), F.lit(0))
        rows.join(F.broadcast(large), "cluster_id", "left").withColumns({"piece": piece, "load": F.lit(load)}) \
            .repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, "cluster_id", "piece").drop("piece", "pieces") \
            .write.mode("append").partitionBy("cluster_id", "load").parquet(table_path(out_base, name))
    clusters.select("cluster_id", "taken_ts", "export_id", F.lit(load).alias("load")) \
        .write.mode("append").parquet(table_path(out_base, "loads"))


def _stored(name: str) -> T.StructType:
    """The fields of a written table; given on reading, lest a cluster's name be taken for a number."""
    fields = SCHEMAS[name].fields[1:] if name in SCHEMAS else T.StructType.fromDDL(EXPORT_LISTS[name]).fields
    return T.StructType([T.StructField("cluster_id", T.StringType()), *fields, T.StructField("load", T.StringType())])


def read_current(spark: SparkSession, out_base: str, name: str) -> DataFrame:
    """The rows of table ``name`` from each cluster's newest load."""
    loads = spark.read.parquet(table_path(out_base, "loads"))
    newest = loads.groupBy("cluster_id").agg(F.max_by("load", F.struct("taken_ts", "export_id", "load")).alias("load"))
    rows = spark.read.schema(_stored(name)).parquet(table_path(out_base, name))
    return rows.join(newest, ["cluster_id", "load"], "left_semi").select([c for c in _stored(name).names if c != "load"])


def write_catalog(catalog: Catalog, out_base: str) -> None:
    """Load the seven catalog tables; every cluster named in any of them is reloaded in all."""
    tables = dict(zip(CATALOG_TABLES, vars(catalog).values()))
    named = [rows.select("cluster_id").distinct() for rows in tables.values()]
    clusters = named[0]
    for more in named[1:]:
        clusters = clusters.union(more)
    now = datetime.datetime.now(datetime.timezone.utc)
    write_load(tables, clusters.distinct().select("cluster_id", F.lit(now).alias("taken_ts"),
                                                  F.lit(0).cast("long").alias("export_id")), out_base)


def read_catalog(spark: SparkSession, out_base: str) -> Catalog:
    """The fleet's catalog as last loaded."""
    return Catalog.from_tables({t: read_current(spark, out_base, t) for t in KEYS if t in CATALOG_TABLES})


def read_exports(exports: DataFrame, lists: Iterable[str] = tuple(EXPORT_LISTS)) -> DataFrame:
    """``export_id, cluster_id, exported_ts, readable`` and, for each of the lists, its entries as JSON texts.

    An export is readable when its body is one well-formed JSON object that holds all the ``lists``;
    otherwise they are null.  Entries keep their order, and their fields are sorted, so that entries
    with equal fields have equal texts.
    """
    # A parser stops after the first value, so the body is read with something behind it.
    alone = F.lit(True)
    for more in (1, 2):
        alone &= F.expr(f"json_array_length(concat('[', body, '{',0' * more}]'))") == more + 1
    parsed = F.try_parse_json("body")
    found = {name: F.transform(F.try_variant_get(parsed, f"$.{name}", "array<variant>"), lambda x: F.to_json(x)) for name in lists}
    rows = exports.select("export_id", "cluster_id", "exported_ts", F.coalesce(alone, F.lit(False)).alias("readable"),
                          *(entries.alias(name) for name, entries in found.items()))
    readable = reduce(and_, [F.col(name).isNotNull() for name in found], F.col("readable"))
    return rows.select("export_id", "cluster_id", "exported_ts", readable.alias("readable"),
                       *(F.when(readable, F.col(name)).alias(name) for name in found))


def entries(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """One row per distinct entry of list ``name``, with its fields and the ``keys``; a field of another type than declared is null."""
    texts = rows.select(*keys, F.explode(F.array_distinct(name)).alias("entry"))
    return texts.select(*keys, F.from_json("entry", EXPORT_LISTS[name]).alias("entry")).select(*keys, "entry.*")


def load_exports(exports: DataFrame, out_base: str, day: datetime.date | None = None) -> DataFrame:
    """Load dated JSON exports and report on each: its status and the distinct entries of its lists.

    The newest readable export of each cluster is written to the tables ``roles``,
    ``members`` and ``relations``; broken ones are reported and change nothing.  With
    ``day``, only exports taken on that date (UTC) are loaded.
    """
    if day is not None:
        exports = exports.where(F.to_date("exported_ts") == F.lit(day))
    lists = materialize(read_exports(exports), "exports")
    newest = Window.partitionBy("cluster_id", "readable").orderBy(F.desc("exported_ts"), F.desc("export_id"))
    status = materialize(lists.select(
        "export_id", "cluster_id", "exported_ts",
        F.when(~F.col("readable"), "unreadable").when(F.row_number().over(newest) == 1, "current")
        .otherwise("superseded").alias("status"),
        *(F.when(F.col("readable"), F.size(F.array_distinct(name))).cast("long").alias(name) for name in EXPORT_LISTS)), "export_status")
    current = status.where("status = 'current'")
    held = lists.join(current.select("export_id"), "export_id", "left_semi")
    write_load({name: entries(held, name, "cluster_id") for name in EXPORT_LISTS},
               current.withColumnRenamed("exported_ts", "taken_ts"), out_base)
    return status.drop("exported_ts")
