"""Role attributes, memberships and the inheritance closure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.model import READ_ALL_ROLE, WRITE_ALL_ROLE
from grantlens.operators.cycles import cyclic_groups
from grantlens.session import materialize, shuffled

ROLE_ATTRS = ["can_login", "conn_limit", "is_super", "inherit", "create_db", "create_role",
              "replication", "bypass_rls"]


def requested_roles(troles: DataFrame, requests_cluster: DataFrame, roles: DataFrame) -> DataFrame:
    """Target roles with their request's cluster and, when they exist, attributes.

    ``requests_cluster`` holds (request_id, cluster_id).  Unknown roles keep their
    row with ``role_exists`` false and null attributes.
    """
    req = troles.join(requests_cluster.select("request_id", "cluster_id"), "request_id", "inner")
    cat = roles.select("cluster_id", "role_name", "role_oid", *ROLE_ATTRS)
    return (req.join(cat, ["cluster_id", "role_name"], "left")
            .withColumn("role_exists", F.col("role_oid").isNotNull()))


def role_lookup(requested: DataFrame) -> DataFrame:
    """Attributes of requested roles that exist; no row for unknown names."""
    return requested.filter("role_exists").select(
        "request_id", "role_name", "role_oid", "can_login", "conn_limit", "is_super", "inherit",
        "create_db", "create_role", "replication", "bypass_rls")


def role_overview(requested: DataFrame) -> DataFrame:
    """Every requested role with ``role_exists`` and its attributes (null if unknown)."""
    return requested.select(
        "request_id", "role_name", "role_exists", "can_login", "conn_limit", "is_super", "inherit",
        "create_db", "create_role", "replication", "bypass_rls")


def role_memberships(requested: DataFrame, roles: DataFrame, members: DataFrame) -> DataFrame:
    """Sorted distinct names of each requested role's direct parents ([] if none)."""
    parents = (members.select("cluster_id", "member_oid", "parent_oid")
               .join(roles.select("cluster_id", F.col("role_oid").alias("parent_oid"),
                                  F.col("role_name").alias("parent_name")),
                     ["cluster_id", "parent_oid"], "inner")
               .select("cluster_id", F.col("member_oid").alias("role_oid"), "parent_name").distinct())
    existing = requested.filter("role_exists").select("request_id", "cluster_id", "role_name", "role_oid")
    lists = (existing.join(parents, ["cluster_id", "role_oid"], "inner")
             .groupBy("request_id", "role_name")
             .agg(F.sort_array(F.collect_set("parent_name")).alias("member_of")))
    return (requested.select("request_id", "role_name")
            .join(lists, ["request_id", "role_name"], "left")
            .select("request_id", "role_name",
                    F.coalesce("member_of", F.array().cast("array<string>")).alias("member_of")))


def membership_edges(roles: DataFrame, members: DataFrame, respect_inherit: bool = True) -> DataFrame:
    """Distinct edges (cluster_id, src, dst) between roles that both exist.

    With ``respect_inherit`` an edge is kept only when it passes privileges:
    ``coalesce(edge.inherit_option, member.inherit)`` is true.
    """
    r = roles.select("cluster_id", "role_oid", "inherit")
    e = (members.select("cluster_id", "member_oid", "parent_oid", "inherit_option")
         .join(r.withColumnRenamed("role_oid", "member_oid"), ["cluster_id", "member_oid"], "inner")
         .join(r.select("cluster_id", F.col("role_oid").alias("parent_oid")),
               ["cluster_id", "parent_oid"], "left_semi"))
    if respect_inherit:
        e = e.filter(F.coalesce("inherit_option", "inherit"))
    return e.select("cluster_id", F.col("member_oid").alias("src"),
                    F.col("parent_oid").alias("dst")).distinct()


def reachability(seeds: DataFrame, edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every (cluster_id, root, node) reachable from ``seeds`` along ``edges``.

    ``seeds`` holds (cluster_id, root, node) start pairs.  ``known`` holds pairs that are
    already found and followed up; they are part of the result.  Semi-naive iteration:
    each round joins only the newest frontier to the edges and removes pairs
    already found, so cycles and diamonds end and give each pair once.  The
    edges and every frontier are written as tables to the shared checkpoint
    folder: that cuts lineage, keeps the plans of later rounds flat (the result
    is a union of written pieces), and gives the planner their measured sizes,
    so it broadcasts the edges or the pairs found so far only while their files
    are under the broadcast threshold and shuffles them beyond it.  Each round
    is one write; an empty frontier ends the loop.  Chains of any length work:
    from the ninth round on, every fourth round also joins the edges with
    themselves, so that each later round goes twice as far.
    """
    edges = materialize(edges.withColumnRenamed("src", "node"), "closure-edges")
    frontier = materialize(seeds.select("cluster_id", "root", "node").distinct(), "closure-frontier")
    found = [frontier] if known is None else [known, frontier]
    while True:
        if len(found) > 8 and len(found) % 4 == 1:
            onward = edges.select("cluster_id", F.col("node").alias("dst"), F.col("dst").alias("far"))
            longer = edges.join(onward, ["cluster_id", "dst"]).select("cluster_id", "node", F.col("far").alias("dst"))
            edges = materialize(edges.unionByName(longer).distinct(), "closure-edges")
        reached = reduce(DataFrame.unionByName, found)
        step = (frontier.join(edges, ["cluster_id", "node"], "inner")
                .select("cluster_id", "root", F.col("dst").alias("node")).distinct()
                .join(shuffled(reached), ["cluster_id", "root", "node"], "left_anti"))
        frontier = materialize(step, "closure-frontier")
        if frontier.isEmpty():
            return reached
        found.append(frontier)


def update_closure(closure: DataFrame, before: DataFrame, after: DataFrame, roots: DataFrame) -> DataFrame:
    """The reachable pairs after some edges came and went, from those before.

    ``closure`` holds (cluster_id, root, node) under the edges ``before``, with every root
    reaching itself; ``roots`` (cluster_id, root) are the nodes that exist now.  Every pair
    with a path over a removed edge is dropped first, also if another path joins it.  The
    search then goes on from what is left: along all edges for the roots that lost a pair,
    along new edges for the rest.  So roots that no change touches are not searched again,
    and a cycle whose last way in was removed cannot keep itself alive.
    """
    edge, pair = ["cluster_id", "src", "dst"], ["cluster_id", "root", "node"]
    gone, new = before.join(after, edge, "left_anti"), after.join(before, edge, "left_anti")
    behind = closure.select("cluster_id", F.col("root").alias("dst"), "node")
    lost = shuffled(materialize(closure.withColumnRenamed("node", "src").join(gone, ["cluster_id", "src"])
                       .select("cluster_id", "root", "dst").distinct().join(behind, ["cluster_id", "dst"])
                       .select(*pair).where("root <> node").distinct(), "closure-lost"))
    kept = shuffled(materialize(closure.join(lost, pair, "left_anti").join(roots, ["cluster_id", "root"], "left_semi")
                       .unionByName(roots.select("cluster_id", "root", F.col("root").alias("node"))).distinct(), "closure-kept"))
    onward = lambda pairs, edges: pairs.withColumnRenamed("node", "src").join(edges, ["cluster_id", "src"]) \
        .select("cluster_id", "root", F.col("dst").alias("node"))
    reopened = kept.join(lost.select("cluster_id", "root").distinct(), ["cluster_id", "root"], "left_semi")
    seeds = onward(kept, new).unionByName(onward(reopened, after)).distinct().join(kept, pair, "left_anti")
    return reachability(seeds, after, kept)


def closure_oids(roles: DataFrame, members: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """(cluster_id, role_oid, principal_oid): principals each role inherits, itself included.

    ``seeds`` (cluster_id, role_oid) limits the start roles; all roles by default.
    """
    start = (seeds if seeds is not None else roles).select("cluster_id", "role_oid").distinct()
    start = start.select("cluster_id", F.col("role_oid").alias("root"), F.col("role_oid").alias("node"))
    reach = reachability(start, membership_edges(roles, members))
    return reach.select("cluster_id", F.col("root").alias("role_oid"), F.col("node").alias("principal_oid"))


def role_closure(roles: DataFrame, members: DataFrame) -> DataFrame:
    """(cluster_id, role_name, principal) for every role of every cluster."""
    names = roles.select("cluster_id", "role_oid", "role_name")
    c = closure_oids(roles, members)
    return (c.join(names, ["cluster_id", "role_oid"], "inner")
            .join(names.select("cluster_id", F.col("role_oid").alias("principal_oid"),
                               F.col("role_name").alias("principal")),
                  ["cluster_id", "principal_oid"], "inner")
            .select("cluster_id", "role_name", "principal").distinct())


def membership_cycles(roles: DataFrame, members: DataFrame) -> DataFrame:
    """Roles that reach themselves over one or more membership edges.

    ``cycle_size`` is the size of the role's strongly connected group (mutual
    reachability), 1 for a lone self-edge.  Inheritance flags are ignored.
    """
    groups = cyclic_groups(membership_edges(roles, members, respect_inherit=False))
    sizes = groups.groupBy("cluster_id", "group").agg(F.count("*").alias("cycle_size"))
    names = roles.select("cluster_id", F.col("role_oid").alias("node"), "role_name")
    return groups.join(sizes, ["cluster_id", "group"]).join(names, ["cluster_id", "node"]).select("cluster_id", "role_name", "cycle_size")


def privileged_roles(roles: DataFrame, members: DataFrame) -> DataFrame:
    """Superusers and roles inheriting the read-all or write-all data roles.

    Inheritance is walked backwards from the two built-in roles, so only their
    descendants are visited rather than the whole fleet's closure.
    """
    builtin = roles.filter(F.col("role_name").isin(READ_ALL_ROLE, WRITE_ALL_ROLE)).select(
        "cluster_id", F.col("role_oid").alias("root"), F.col("role_oid").alias("node"))
    edges = membership_edges(roles, members).select(
        "cluster_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    reach = reachability(builtin, edges)
    names = roles.select("cluster_id", "role_oid", "role_name", "is_super")
    kinds = roles.select("cluster_id", F.col("role_oid").alias("root"), F.col("role_name").alias("builtin"))
    flags = (reach.join(kinds, ["cluster_id", "root"], "inner")
             .groupBy("cluster_id", F.col("node").alias("role_oid"))
             .agg(F.bool_or(F.col("builtin") == READ_ALL_ROLE).alias("reads_all"),
                  F.bool_or(F.col("builtin") == WRITE_ALL_ROLE).alias("writes_all")))
    out = names.join(flags, ["cluster_id", "role_oid"], "left").select(
        "cluster_id", "role_name", "is_super",
        F.coalesce("reads_all", F.lit(False)).alias("reads_all"),
        F.coalesce("writes_all", F.lit(False)).alias("writes_all"))
    return out.filter(F.col("is_super") | F.col("reads_all") | F.col("writes_all")).distinct()
