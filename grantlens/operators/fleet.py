"""Fleet-wide catalog health: inventories, dangling references, request checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import cluster_of, is_system_schema, split_list
from grantlens.sources.catalog import Catalog


def fleet_inventory(cat: Catalog) -> DataFrame:
    """Per cluster: databases, schemas, tables, sequences, views, functions, roles, login roles."""
    dbs = cat.databases.filter(~F.col("is_template")).select("cluster_id", "db_name")
    schemas = (cat.schemas.filter(~is_system_schema(F.col("schema_name")))
               .join(dbs, ["cluster_id", "db_name"], "left_semi")
               .select("cluster_id", "db_name", "schema_oid"))
    rels = (cat.relations.join(schemas, ["cluster_id", "db_name", "schema_oid"], "left_semi")
            .groupBy("cluster_id")
            .agg(F.count_if(F.col("rel_kind").isin("r", "p")).alias("tables"),
                 F.count_if(F.col("rel_kind") == "S").alias("sequences"),
                 F.count_if(F.col("rel_kind").isin("v", "m")).alias("views")))
    funcs = (cat.functions.join(schemas, ["cluster_id", "db_name", "schema_oid"], "left_semi")
             .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("functions")))
    roles = cat.roles.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("roles"), F.count_if("can_login").alias("login_roles"))
    db_counts = dbs.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("databases"))
    schema_counts = schemas.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("schemas"))
    out = roles
    for part in (db_counts, schema_counts, rels, funcs):
        out = out.join(part, "cluster_id", "left")
    cols = ["databases", "schemas", "tables", "sequences", "views", "functions", "roles", "login_roles"]
    return out.select("cluster_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def extension_inventory(cat: Catalog) -> DataFrame:
    """Per installed extension name: clusters and non-template databases having it."""
    rows = (cat.databases.filter(~F.col("is_template"))
            .select("cluster_id", "db_name", F.explode("extensions").alias("extension_name"))
            .distinct())
    return rows.groupBy("extension_name").agg(
        F.count_distinct("cluster_id").cast("bigint").alias("clusters"),
        F.count(F.lit(1)).cast("bigint").alias("databases"))


def dangling_references(cat: Catalog) -> DataFrame:
    """Role OIDs referenced by memberships, owners or default ACLs but absent from the roles export."""
    refs = [
        cat.members.select("cluster_id", F.lit("catalog_members").alias("table_name"),
                           F.lit("member_oid").alias("column_name"), F.col("member_oid").alias("missing_oid")),
        cat.members.select("cluster_id", F.lit("catalog_members").alias("table_name"),
                           F.lit("parent_oid").alias("column_name"), F.col("parent_oid").alias("missing_oid")),
    ]
    for name, df in (("catalog_databases", cat.databases), ("catalog_schemas", cat.schemas),
                     ("catalog_relations", cat.relations), ("catalog_functions", cat.functions),
                     ("catalog_default_acls", cat.default_acls)):
        refs.append(df.select("cluster_id", F.lit(name).alias("table_name"),
                              F.lit("owner_oid").alias("column_name"), F.col("owner_oid").alias("missing_oid")))
    # Rows are already one per catalog row, so a plain count is a count of distinct rows.
    all_refs = reduce(DataFrame.unionByName, refs)
    counts = (all_refs.groupBy("cluster_id", "table_name", "column_name", "missing_oid")
              .agg(F.count(F.lit(1)).cast("bigint").alias("referencing_rows")))
    known = cat.roles.select("cluster_id", F.col("role_oid").alias("missing_oid"))
    return counts.join(known, ["cluster_id", "missing_oid"], "left_anti").select(
        "cluster_id", "table_name", "column_name", "missing_oid", "referencing_rows")


def request_scope_check(cat: Catalog, requests: DataFrame) -> DataFrame:
    """Whether each tool request's cluster, database and named roles exist."""
    req = requests.select("request_id", "tool", F.trim("database").alias("database"), "roles",
                          cluster_of(F.col("host"), F.col("port")).alias("cluster_id"))
    clusters = cat.roles.select("cluster_id").distinct().withColumn("cluster_known", F.lit(True))
    dbs = cat.databases.select("cluster_id", F.col("db_name").alias("database")).distinct().withColumn(
        "db_found", F.lit(True))
    names = (req.filter(F.col("tool") == "validate")
             .select("request_id", "cluster_id", F.explode(split_list(F.col("roles"))).alias("role_name"))
             .distinct())
    existing = cat.roles.select("cluster_id", "role_name").distinct().withColumn("found", F.lit(True))
    role_counts = (names.join(existing, ["cluster_id", "role_name"], "left")
                   .groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("named"), F.count_if(F.col("found").isNull()).alias("missing")))
    out = (req.join(clusters, "cluster_id", "left").join(dbs, ["cluster_id", "database"], "left")
           .join(role_counts, "request_id", "left"))
    is_validate = F.col("tool") == "validate"
    return out.select(
        "request_id", "tool", "cluster_id",
        F.coalesce("cluster_known", F.lit(False)).alias("cluster_known"),
        ((F.col("database") == "") | F.coalesce("db_found", F.lit(False))).alias("database_known"),
        F.when(is_validate, F.coalesce("named", F.lit(0))).cast("bigint").alias("roles_named"),
        F.when(is_validate, F.coalesce("missing", F.lit(0))).cast("bigint").alias("roles_missing"))
