"""Which login roles gained or lost which table privileges between dated exports.

A role holds a privilege through a principal it acts as: itself, a role it inherits
from, everyone, or the superusers.  Both sides, who acts as whom and what is granted
to whom, are kept as spans of successive exports.  Only where a span starts or ends
can a privilege be gained or lost, so only there the two sides are joined, and what
was held through another principal just before or after is taken out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.acl import ALL_TABLE
from grantlens.model import PUBLIC, READ_ALL_ROLE, WRITE_ALL_ROLE
from grantlens.operators.privileges import privilege_grants
from grantlens.operators.roles import membership_edges, reachability, update_closure
from grantlens.session import materialize, shuffled
from grantlens.sources.loads import entries

SUPERUSERS = ""  # no role is called so
TABLE = ["db_name", "rel_oid"]


def spans(rows: DataFrame, *keys: str) -> DataFrame:
    """``cluster_id, <keys>, first, last``: maximal runs of successive exports that hold a row."""
    nth = F.row_number().over(Window.partitionBy("cluster_id", *keys).orderBy("place"))
    return rows.select("cluster_id", *keys, "place").distinct().withColumn("run", F.col("place") - nth) \
        .groupBy("cluster_id", *keys, "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).drop("run")


def closure_by_export(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """``cluster_id, place, root, node``: every role with all roles it inherits from, in each export.

    ``roles`` holds ``cluster_id, place, root`` and ``edges`` ``cluster_id, place, src, dst``.  The first
    exports of all clusters are searched whole; each later one only updates what the one before it gave.
    """
    at = lambda rows, place: rows.where(F.col("place") == place).drop("place")
    last = roles.agg(F.max("place")).first()[0] or 0
    found: list[DataFrame] = []
    for place in range(1, last + 1):
        roots, after = at(roles, place), at(edges, place)
        if not found:
            pairs = reachability(roots.select("cluster_id", "root", F.col("root").alias("node")), after)
        else:
            # Clusters without a further export are done.
            clusters = roots.select("cluster_id").distinct()
            before, closure = (rows.join(clusters, "cluster_id", "left_semi") for rows in (at(edges, place - 1), found[-1].drop("place")))
            pairs = update_closure(closure, before, after, roots)
        found.append(shuffled(materialize(pairs.withColumn("place", F.lit(place)), "closure")))
    return reduce(DataFrame.unionByName, found) if found else roles.select("cluster_id", "place", "root", F.col("root").alias("node"))


def _acting(roles: DataFrame, members: DataFrame) -> DataFrame:
    """Spans of ``role_name, principal``: as whom each login role acts."""
    names = roles.select("cluster_id", "place", F.col("role_oid").alias("src"), F.col("role_name").alias("root"))
    by_export = lambda rows: rows.withColumn("cluster_id", F.struct("cluster_id", "place")).drop("place")
    edges = membership_edges(by_export(roles), by_export(members)).select("cluster_id.*", "src", "dst")
    named = edges.join(names, ["cluster_id", "place", "src"]) \
        .join(names.withColumnsRenamed({"src": "dst", "root": "parent"}), ["cluster_id", "place", "dst"]) \
        .select("cluster_id", "place", F.col("root").alias("src"), F.col("parent").alias("dst")).distinct()
    closure = closure_by_export(names.select("cluster_id", "place", "root").distinct(), materialize(named, "edges"))
    logins = roles.where("can_login").select("cluster_id", "place", "role_name", "is_super")
    inherited = closure.withColumnsRenamed({"root": "role_name", "node": "principal"}) \
        .join(logins.drop("is_super"), ["cluster_id", "place", "role_name"], "left_semi")
    built_in = logins.select("cluster_id", "place", "role_name", F.explode(F.when(
        F.col("is_super"), F.array(F.lit(PUBLIC), F.lit(SUPERUSERS))).otherwise(F.array(F.lit(PUBLIC)))).alias("principal"))
    return spans(inherited.unionByName(built_in), "role_name", "principal")


def _granted(roles: DataFrame, relations: DataFrame) -> DataFrame:
    """Spans of ``db_name, rel_oid, principal, privilege``: what each base table grants to whom."""
    by_export = lambda rows: rows.withColumn("cluster_id", F.struct("cluster_id", "place")).drop("place")
    objects = relations.select("cluster_id", "place", *TABLE, F.lit("relation").alias("object_type"), "kind", "owner_oid", "acl")
    explicit = privilege_grants(by_export(objects), by_export(roles)).select("cluster_id.*", *TABLE, F.col("grantee").alias("principal"), "privilege")
    rights = [(SUPERUSERS, p) for p in ALL_TABLE] + [(READ_ALL_ROLE, "SELECT"), *((WRITE_ALL_ROLE, p) for p in ("INSERT", "UPDATE", "DELETE"))]
    given = F.array(*(F.struct(F.lit(who).alias("principal"), F.lit(what).alias("privilege")) for who, what in rights))
    always = spans(objects, *TABLE).select("*", F.inline(given))
    return spans(explicit, *TABLE, "principal", "privilege").unionByName(always)


def access_changes(exports: DataFrame) -> DataFrame:
    """``export_id, cluster_id, role_name, db_name, rel_oid, privilege, change`` for exports as :func:`read_exports` gives them.

    Each cluster's readable exports are compared in order of ``exported_ts``, then ``export_id``.  A role
    holds what a table's ACL, or under a null ACL its ownership, gives to it, to PUBLIC or to a role it
    inherits from; superusers and the built-in data roles count too.  ``change`` is 'gained' or 'lost', at
    the later export.  Roles are the same by name, tables by database and OID.
    """
    order = Window.partitionBy("cluster_id").orderBy("exported_ts", "export_id")
    ranked = materialize(exports.where("readable").withColumn("place", F.row_number().over(order)), "ranked-exports")
    key = ("cluster_id", "place")
    roles = shuffled(materialize(entries(ranked, "roles", *key).where("name is not null").select(
        *key, F.col("oid").alias("role_oid"), F.col("name").alias("role_name"), F.coalesce("inherit", F.lit(False)).alias("inherit"),
        F.coalesce("login", F.lit(False)).alias("can_login"), F.coalesce("super", F.lit(False)).alias("is_super")).distinct(), "export-roles"))
    members = entries(ranked, "members", *key).select(*key, F.col("member").alias("member_oid"), F.col("parent").alias("parent_oid"), "inherit_option")
    relations = entries(ranked, "relations", *key).where(F.col("kind").isin("r", "p")).select(
        *key, F.col("db").alias("db_name"), F.col("oid").alias("rel_oid"), "kind", F.col("owner").alias("owner_oid"), "acl")
    acting = shuffled(materialize(_acting(roles, members), "acting-roles")).alias("a")
    granted = shuffled(materialize(_granted(roles, relations), "granted-privileges")).alias("g")
    exported = ranked.select(*key, "export_id")

    held = ["cluster_id", "place", "role_name", *TABLE, "privilege"]
    spanning = lambda place: place.between(F.col("a.first"), F.col("a.last")) & place.between(F.col("g.first"), F.col("g.last"))

    def changed(edge: str, step: int) -> DataFrame:
        """What is held where spans start, or end, and was not held ``step`` exports further."""
        both = acting.join(granted, ["cluster_id", "principal"])
        turns = [both.where(spanning(F.col(f"{side}.{edge}"))).withColumn("at", F.col(f"{side}.{edge}")) for side in ("a", "g")]
        candidates = reduce(DataFrame.unionByName, [t.select("cluster_id", "at", "role_name", *TABLE, "privilege") for t in turns]).distinct()
        # The exports compared are named by the later one; there is nothing before the first or after the last.
        rows = materialize(candidates.withColumn("place", F.col("at") + max(step, 0)).join(exported, list(key)).where("place > 1"), "access-turns")
        other = F.col("at") + step
        still = rows.join(granted, ["cluster_id", *TABLE, "privilege"]).join(acting, ["cluster_id", "role_name", "principal"]) \
            .where(spanning(other)).select(*held).distinct()
        return rows.join(shuffled(still), held, "left_anti")

    gained = changed("first", -1).withColumn("change", F.lit("gained"))
    lost = changed("last", 1).withColumn("change", F.lit("lost"))
    return gained.unionByName(lost).select("export_id", "cluster_id", "role_name", *TABLE, "privilege", "change")
