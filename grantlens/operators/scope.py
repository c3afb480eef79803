"""Audit scope: requested roles, visited databases, target schemas and objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import cluster_of, is_system_schema, split_list


def validate_requests(requests: DataFrame) -> DataFrame:
    """Audit (``validate``) requests with their cluster key."""
    return (requests.filter(F.col("tool") == "validate")
            .withColumn("cluster_id", cluster_of(F.col("host"), F.col("port"))))


def target_roles(requests: DataFrame) -> DataFrame:
    """Distinct (request_id, role_name) from each audit request's comma list.

    Items are trimmed of spaces, blank items dropped and repeats removed; case
    is kept.
    """
    return (validate_requests(requests)
            .select("request_id", F.explode(split_list(F.col("roles"))).alias("role_name"))
            .distinct())


def role_list_errors(requests: DataFrame) -> DataFrame:
    """Audit requests whose role list holds no names: an error to report."""
    return (validate_requests(requests)
            .filter(F.size(split_list(F.col("roles"))) == 0)
            .select("request_id", F.lit("no target roles").alias("error")))


def database_list(databases: DataFrame) -> DataFrame:
    """Databases an audit visits: not templates and accepting connections."""
    return (databases.filter(~F.col("is_template") & F.col("allow_conn"))
            .select("cluster_id", "db_name").distinct())


def audit_scope(requests: DataFrame, databases: DataFrame) -> DataFrame:
    """(request_id, cluster_id, db_name, schema_filter) for every audit request.

    An empty database covers every visited database of the cluster; otherwise
    only the one of exactly that name.  Requests without target roles, or whose
    cluster or database is unknown, give no rows.
    """
    req = (validate_requests(requests)
           .filter(F.size(split_list(F.col("roles"))) > 0)
           .select("request_id", "cluster_id", F.col("schemas").alias("schema_filter"),
                   F.when(F.trim("database") == "", F.lit(None)).otherwise(F.col("database"))
                   .alias("wanted_db")))
    dbs = database_list(databases)
    # Two equi-joins instead of one OR condition: named databases join on
    # (cluster_id, db_name); "all databases" requests join on cluster_id and
    # emit exactly the rows of their output.
    named = (req.filter(F.col("wanted_db").isNotNull())
             .join(dbs.withColumnRenamed("db_name", "wanted_db"), ["cluster_id", "wanted_db"], "inner")
             .withColumnRenamed("wanted_db", "db_name"))
    every = req.filter(F.col("wanted_db").isNull()).drop("wanted_db").join(dbs, "cluster_id", "inner")
    cols = ["request_id", "cluster_id", "db_name", "schema_filter"]
    return named.select(*cols).unionByName(every.select(*cols))


def target_schemas(scope: DataFrame, schemas: DataFrame) -> DataFrame:
    """Non-system schemas of each scoped database that pass the schema filter."""
    sch = schemas.filter(~is_system_schema(F.col("schema_name"))).select(
        "cluster_id", "db_name", "schema_oid", "schema_name")
    joined = scope.join(sch, ["cluster_id", "db_name"], "inner")
    return (joined.filter((F.col("schema_filter") == "") | (F.col("schema_name") == F.col("schema_filter")))
            .select("request_id", "cluster_id", "db_name", "schema_oid", "schema_name")
            .distinct())


def target_objects(tschemas: DataFrame, relations: DataFrame, functions: DataFrame,
                   table_kinds: tuple[str, ...] = ("r", "p")) -> DataFrame:
    """Tables (base tables by default), sequences (S) and all functions in target schemas."""
    rels = relations.filter(F.col("rel_kind").isin(*table_kinds, "S")).select(
        "cluster_id", "db_name", "schema_oid",
        F.when(F.col("rel_kind") == "S", "sequence").otherwise("table").alias("object_type"),
        F.col("rel_oid").alias("object_oid"), F.col("rel_name").alias("object_name"),
        F.lit(None).cast("string").alias("identity_args"))
    funcs = functions.select(
        "cluster_id", "db_name", "schema_oid", F.lit("function").alias("object_type"),
        F.col("func_oid").alias("object_oid"), F.col("func_name").alias("object_name"),
        "identity_args")
    objs = rels.unionByName(funcs)
    key = ["request_id", "db_name", "object_type", "object_oid"]
    return (tschemas.join(objs, ["cluster_id", "db_name", "schema_oid"], "inner")
            .select("request_id", "cluster_id", "db_name", "object_type", "object_oid",
                    "schema_oid", "schema_name", "object_name", "identity_args")
            # Dealt out by the key first, the rows are sorted once instead of on both sides of a shuffle.
            .repartition(*key).dropDuplicates(key))
