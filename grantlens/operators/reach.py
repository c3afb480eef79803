"""Who can really reach each table of a fleet, counted with role bitmaps.

A login role reads a table when it may connect to the database, use the schema and
select from the table.  Each of the three is a set of roles, and many objects share
the same set, because they name the same grantees.  So every distinct list of
grantees becomes one bitmap of login roles, the union of its grantees' bitmaps, and
the three bitmaps are intersected once for all tables alike.  Roles and tables never
meet as rows.  A bitmap is kept in words of 64 roles, as most clusters have few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.acl import PRIVILEGE_LETTERS, PUBLIC_DEFAULT_DATABASE, parse_item
from grantlens.functions.text import is_system_schema
from grantlens.model import DATABASE_OWNER_ROLE, READ_ALL_ROLE, WRITE_ALL_ROLE
from grantlens.operators.numbering import number_rows
from grantlens.operators.roles import closure_oids
from grantlens.session import materialize, shuffled
from grantlens.sources.catalog import Catalog

DB = ["cluster_id", "db_name"]
# Holders that no role row stands for, beside the roles' own OIDs.
EVERYONE, SUPERUSERS = 0, -1
WRITES = ["INSERT", "UPDATE", "DELETE", "TRUNCATE"]


def _named(name: Column | str) -> Column:
    return F.struct((F.lit(name) if isinstance(name, str) else name).alias("name"), F.lit(None).cast("bigint").alias("oid"))


def _numbered(oid: Column | int) -> Column:
    return F.struct(F.lit(None).cast("string").alias("name"), (F.lit(oid) if isinstance(oid, int) else oid).cast("bigint").alias("oid"))


def grantees(privileges: list[str], data_roles: list[str], public_default: bool = False) -> Column:
    """The sorted distinct holders, by name or OID, of any of the privileges on a row with ``acl`` and ``owner_oid``.

    Superusers always hold them, and so do the built-in ``data_roles``.  Under a null ACL the owner
    does, and everyone too with ``public_default``.
    """
    letters = "".join(letter for letter, privilege in PRIVILEGE_LETTERS.items() if privilege in privileges)

    def holder(item: Column) -> Column:
        parsed = parse_item(item)
        return F.when(parsed["ok"] & parsed["letters"].rlike(f"[{letters}]"),
                      F.when(item.startswith("="), _numbered(EVERYONE)).otherwise(_named(parsed["grantee"])))

    default = [_numbered(F.col("owner_oid"))] + ([_numbered(EVERYONE)] if public_default else [])
    listed = F.when(F.col("acl").isNull(), F.array(*default)).otherwise(F.filter(F.transform("acl", holder), lambda x: x.isNotNull()))
    return F.array_sort(F.array_distinct(F.concat(listed, F.array(_numbered(SUPERUSERS), *map(_named, data_roles)))))


def holder_bitmaps(cat: Catalog, closure: DataFrame) -> DataFrame:
    """``cluster_id, oid, word, bits``: the login roles that act with each role's privileges, everyone and superusers."""
    logins = materialize(number_rows(cat.roles.where("can_login").select("cluster_id", "role_oid", "is_super"),
                                     ["cluster_id"], ["role_oid"], "n"), "login-roles")
    pairs = (closure.join(logins, ["cluster_id", "role_oid"]).select("cluster_id", F.col("principal_oid").alias("oid"), "n")
             .unionByName(logins.select("cluster_id", F.lit(EVERYONE).cast("bigint").alias("oid"), "n"))
             .unionByName(logins.where("is_super").select("cluster_id", F.lit(SUPERUSERS).cast("bigint").alias("oid"), "n")))
    return pairs.groupBy("cluster_id", "oid", F.expr("n div 64").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, n % 64)")).alias("bits"))


def set_bitmaps(sets: DataFrame, cat: Catalog) -> DataFrame:
    """``cluster_id, db_name, holders, word, bits``: the login roles behind each distinct list of grantees."""
    names = cat.roles.select("cluster_id", F.col("role_name").alias("name"), F.col("role_oid").alias("known"))
    closure = materialize(closure_oids(cat.roles, cat.members), "closure")
    listed = sets.distinct().select(*DB, "holders", F.explode("holders").alias("holder")).select(*DB, "holders", "holder.*")
    found = listed.where("name is null").drop("name").unionByName(
        listed.where("name is not null").join(names, ["cluster_id", "name"]).select(*DB, "holders", F.col("known").alias("oid")))
    # Within its database, the owner acts as a member of the built-in owner role.
    owner_role = names.where(F.col("name") == DATABASE_OWNER_ROLE).select("cluster_id", F.col("known").alias("role_oid"))
    lent = closure.join(owner_role, ["cluster_id", "role_oid"], "left_semi").select("cluster_id", F.col("principal_oid").alias("oid"))
    owners = cat.databases.join(cat.roles.where("inherit").select("cluster_id", F.col("role_oid").alias("owner_oid")),
                                ["cluster_id", "owner_oid"], "left_semi").select(*DB, "owner_oid")
    through_owner = found.join(lent, ["cluster_id", "oid"], "left_semi").join(owners, DB) \
        .select(*DB, "holders", F.col("owner_oid").alias("oid"))
    return found.unionByName(through_owner).join(holder_bitmaps(cat, closure), ["cluster_id", "oid"]) \
        .groupBy(*DB, "holders", "word").agg(F.bit_or("bits").alias("bits"))


def table_reach(cat: Catalog) -> DataFrame:
    """Per base table of every database an audit visits: the login roles that can read it and those that can change it.

    Both need CONNECT on the database and USAGE on the schema.  Reading needs SELECT; changing needs
    INSERT, UPDATE, DELETE or TRUNCATE.  Superusers count in both; a table that nobody reaches shows 0.
    """
    databases = cat.databases.where("allow_conn and not is_template").select(*DB, grantees(["CONNECT"], [], "CONNECT" in PUBLIC_DEFAULT_DATABASE).alias("connect"))
    schemas = materialize(
        cat.schemas.where(~is_system_schema(F.col("schema_name"))).join(databases, DB)
        .select(*DB, "schema_oid", "schema_name", "connect", grantees(["USAGE"], [READ_ALL_ROLE, WRITE_ALL_ROLE]).alias("usage")), "reach-schemas")
    tables = materialize(
        cat.relations.where(F.col("rel_kind").isin("r", "p"))
        .select(*DB, "schema_oid", "rel_oid", F.col("rel_name").alias("table_name"),
                grantees(["SELECT"], [READ_ALL_ROLE]).alias("read"), grantees(WRITES, [WRITE_ALL_ROLE]).alias("write"))
        .join(schemas.select(*DB, "schema_oid", "schema_name"), [*DB, "schema_oid"]), "reach-tables")
    lists = [(schemas, "connect"), (schemas, "usage"), (tables, "read"), (tables, "write")]
    sets = reduce(DataFrame.unionByName, [rows.select(*DB, F.col(name).alias("holders")) for rows, name in lists])
    bitmaps = shuffled(materialize(set_bitmaps(sets, cat), "role-sets"))

    def bits_of(name: str) -> DataFrame:
        return bitmaps.withColumnsRenamed({"holders": name, "bits": f"{name}_bits"})

    entered = schemas.join(bits_of("connect"), [*DB, "connect"]).join(bits_of("usage"), [*DB, "usage", "word"])
    gates = entered.select(*DB, "schema_oid", "word", F.col("connect_bits").bitwiseAND(F.col("usage_bits")).alias("gate_bits"))
    alike = tables.select(*DB, "schema_oid", F.explode(F.array("read", "write")).alias("holders")).distinct()
    reaching = alike.join(bitmaps, [*DB, "holders"]).join(gates, [*DB, "schema_oid", "word"])
    counts = shuffled(materialize(reaching.groupBy(*DB, "schema_oid", "holders").agg(
        F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("gate_bits")))).alias("roles")), "reach-counts"))
    for name, counted in (("read", "readers"), ("write", "writers")):
        tables = tables.join(counts.withColumnsRenamed({"holders": name, "roles": counted}), [*DB, "schema_oid", name], "left")
    return tables.select(*DB, "rel_oid", "schema_name", "table_name",
                         *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readers", "writers")))
