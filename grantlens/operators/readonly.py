"""Whether audited roles are what their owners think: able to read everything, and to change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.model import PUBLIC
from grantlens.operators import matrices
from grantlens.operators.privileges import Access
from grantlens.operators.scope import target_schemas
from grantlens.session import materialize

KEY = ["request_id", "cluster_id", "db_name"]
WRITES = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")


def readonly_check(access: Access) -> DataFrame:
    """``request_id, db_name, role_name, relations, readable, writable, reads_all, read_only`` per audited database and existing role.

    Looked at are the tables, views, foreign tables and sequences of the target schemas.  ``reads_all`` needs
    CONNECT, USAGE on every target schema and SELECT on every relation; ``read_only`` that nothing can be
    changed and no target schema lets the role create objects.  What everyone holds is counted once for all
    roles, so roles and relations are not paired.
    """
    schemas = target_schemas(access.scope, access.cat.schemas)
    objects = materialize(access.cat.relations.where(F.col("rel_kind").isin("r", "p", "v", "f", "S"))
                          .select("cluster_id", "db_name", "schema_oid", F.col("rel_oid").alias("object_oid"))
                          .join(schemas, ["cluster_id", "db_name", "schema_oid"]).select(*KEY, "object_oid").distinct(), "checked-relations")
    way = F.when(F.col("privilege") == "SELECT", F.lit("read")).when(F.col("privilege").isin(*WRITES), F.lit("write"))
    one = ["cluster_id", "db_name", "object_oid"]
    grants = access.grants("relation").select(*one, "grantee", way.alias("way")).where("way is not null").distinct() \
        .join(objects.select(*one).distinct(), one, "left_semi")
    public = grants.where(F.col("grantee") == PUBLIC).drop("grantee")
    named = grants.where(F.col("grantee") != PUBLIC).join(public, [*one, "way"], "left_anti")
    counts = lambda rows, *keys: rows.groupBy(*KEY, *keys)
    by_way = lambda prefix: [F.count_if(F.col("way") == w).alias(f"{prefix}_{w}") for w in ("read", "write")]
    total = counts(objects).agg(F.count("*").alias("relations"))
    everyone = counts(objects.join(public, one)).agg(*by_way("public"))
    own = counts(objects.join(named, one).join(access.principals.withColumnRenamed("principal", "grantee"), [*KEY, "grantee"])
                 .select(*KEY, "role_name", "object_oid", "way").distinct(), "role_name").agg(*by_way("own"))

    role = ["request_id", "db_name", "role_name"]
    entered = matrices.schema_privileges(access).groupBy(*role).agg(F.bool_and("can_usage").alias("enters"), F.bool_or("can_create").alias("creates"))
    rows = access.roles.join(total, KEY, "left").join(everyone, KEY, "left").join(own, [*KEY, "role_name"], "left") \
        .join(entered, role, "left").join(matrices.database_privileges(access).select(*role, "can_connect"), role)
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    held = lambda everything, w: F.when(everything, known("relations")).otherwise(known(f"public_{w}") + known(f"own_{w}"))
    return rows.select(
        *role, known("relations").cast("bigint").alias("relations"),
        held(F.col("is_super") | F.col("reads_all"), "read").cast("bigint").alias("readable"),
        held(F.col("is_super") | F.col("writes_all"), "write").cast("bigint").alias("writable"), "can_connect", "enters", "creates").select(
        *role, "relations", "readable", "writable",
        (F.col("can_connect") & F.coalesce("enters", F.lit(True)) & (F.col("readable") == F.col("relations"))).alias("reads_all"),
        ((F.col("writable") == 0) & ~F.coalesce("creates", F.lit(False))).alias("read_only"))
