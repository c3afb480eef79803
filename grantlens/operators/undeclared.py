"""Direct privileges that no spec declares: the candidates for revoking.

Specs grant whole classes of objects ("all tables in schema"), the catalog lists single
grants.  The specs' rules stay as they are, one row for each role, schema and class, and
every single grant looks up the rule for its own class.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.acl import explode_acl
from grantlens.operators.reconcile import default_privilege_changes, grant_changes
from grantlens.sources.catalog import Catalog

DB = ["cluster_id", "db_name"]


def declared_rules(specs: DataFrame) -> DataFrame:
    """``cluster_id, db_name, schema_name, role_name, object_class, declared``: the privileges that any spec gives on a class."""
    rule = ["spec_id", "role_name", "schema_name", "object_class", "privileges"]
    rows = grant_changes(specs).select(*rule).unionByName(default_privilege_changes(specs).select(*rule))
    named = rows.join(specs.select("spec_id", "cluster_id", F.col("database").alias("db_name")), "spec_id")
    return named.select(*DB, "schema_name", "role_name", "object_class", F.explode(F.split("privileges", ", ")).alias("privilege")) \
        .groupBy(*DB, "schema_name", "role_name", "object_class").agg(F.collect_set("privilege").alias("declared"))


def _relation_class(kind: Column) -> Column:
    return F.when(kind == "S", "sequences").when(kind.isin("r", "p", "v", "m", "f"), "tables")


def undeclared_grants(specs: DataFrame, cat: Catalog) -> DataFrame:
    """``cluster_id, db_name, role_name, object_type, object_oid, privilege, is_grantable``.

    Looked at are the schemas that a valid spec lists for its database, with their relations and
    functions, and the roles that any valid spec lists there.  Grants to PUBLIC or to groups are not
    theirs, and an owner's own objects are left out.  ``ALL`` declares every privilege of its class;
    objects of no class, such as procedures, cannot be declared.
    """
    of_db = specs.select("cluster_id", F.col("database").alias("db_name"), "schemas", "roles")
    managed_schemas = of_db.select(*DB, F.explode("schemas").alias("schema_name")).distinct()
    oids = cat.roles.groupBy("cluster_id", "role_name").agg(F.collect_set("role_oid").alias("role_oids"))
    managed_roles = of_db.select(*DB, F.explode("roles.role_name").alias("role_name")).distinct() \
        .join(oids, ["cluster_id", "role_name"], "left").withColumnRenamed("role_name", "grantee")

    schemas = cat.schemas.join(managed_schemas, [*DB, "schema_name"], "left_semi")
    names = schemas.select(*DB, "schema_oid", "schema_name")
    objects = reduce(DataFrame.unionByName, [
        schemas.select(*DB, "schema_name", F.lit("schema").alias("object_type"), F.col("schema_oid").alias("object_oid"),
                       F.lit("schema").alias("object_class"), "owner_oid", "acl"),
        cat.relations.join(names, [*DB, "schema_oid"]).select(
            *DB, "schema_name", F.lit("relation").alias("object_type"), F.col("rel_oid").alias("object_oid"),
            _relation_class(F.col("rel_kind")).alias("object_class"), "owner_oid", "acl"),
        cat.functions.join(names, [*DB, "schema_oid"]).select(
            *DB, "schema_name", F.lit("function").alias("object_type"), F.col("func_oid").alias("object_oid"),
            F.when(F.col("func_kind") != "p", "functions").alias("object_class"), "owner_oid", "acl")])

    direct = explode_acl(objects.where("acl is not null"), keep_item=True).where(~F.col("_item").startswith("=")) \
        .join(managed_roles, [*DB, "grantee"]).where(~F.coalesce(F.array_contains("role_oids", F.col("owner_oid")), F.lit(False))) \
        .withColumnRenamed("grantee", "role_name")
    ruled = direct.join(declared_rules(specs), [*DB, "schema_name", "role_name", "object_class"], "left")
    declared = F.array_contains("declared", F.col("privilege")) | F.array_contains("declared", F.lit("ALL"))
    return ruled.where(~F.coalesce(declared, F.lit(False))).groupBy(*DB, "role_name", "object_type", "object_oid", "privilege") \
        .agg(F.bool_or("is_grantable").alias("is_grantable"))
