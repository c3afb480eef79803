"""Strongly connected groups of a graph, one row a node and never one a pair.

Most nodes of a role graph lie on chains or outside of any cycle, and go first: nodes
without a way in or out are dropped, and nodes with one way in and one way out are
bridged.  Both shrink chains and rings of any length by a share in every round.  What is
left is coloured: every node takes the largest node that reaches it, and those that
reach the node of their colour again are its group.  Last, a bridged node belongs to the
group that both its neighbours share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.session import materialize

EDGE = ["cluster_id", "src", "dst"]


def _degrees(edges: DataFrame) -> DataFrame:
    """``cluster_id, node, came_from, goes_to, ins, outs``; a neighbour is only told where it is the only one."""
    into = edges.groupBy("cluster_id", F.col("dst").alias("node")).agg(F.min("src").alias("came_from"), F.count("*").alias("ins"))
    out = edges.groupBy("cluster_id", F.col("src").alias("node")).agg(F.min("dst").alias("goes_to"), F.count("*").alias("outs"))
    return into.join(out, ["cluster_id", "node"])


def shrink(edges: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Edges without dead ends and with some chain nodes bridged, and ``cluster_id, node, came_from, goes_to`` of those nodes."""
    nodes = materialize(_degrees(edges), "graph-nodes")
    draw = lambda node: F.xxhash64(F.lit(turn), "cluster_id", node)
    chain = nodes.where("ins = 1 and outs = 1 and came_from <> node")
    # Of neighbouring chain nodes, only the one with the smallest draw is bridged.
    others = chain.select("cluster_id", F.col("node").alias("other"))
    beside = chain.join(others.withColumnsRenamed({"other": "came_from"}).withColumn("after_chain", F.lit(True)), ["cluster_id", "came_from"], "left") \
        .join(others.withColumnsRenamed({"other": "goes_to"}).withColumn("before_chain", F.lit(True)), ["cluster_id", "goes_to"], "left")
    first = lambda flag, other: F.col(flag).isNull() | (F.struct(draw("node"), "node") < F.struct(draw(other), other))
    bridged = materialize(beside.where(first("after_chain", "came_from") & first("before_chain", "goes_to"))
                          .select("cluster_id", "node", "came_from", "goes_to"), "bridged-nodes")
    stay = nodes.select("cluster_id", "node").join(bridged, ["cluster_id", "node"], "left_anti")
    kept = edges.join(stay.withColumnRenamed("node", "src"), ["cluster_id", "src"], "left_semi") \
        .join(stay.withColumnRenamed("node", "dst"), ["cluster_id", "dst"], "left_semi").select(*EDGE)
    bridges = bridged.select("cluster_id", F.col("came_from").alias("src"), F.col("goes_to").alias("dst"))
    return materialize(kept.unionByName(bridges).distinct(), "graph-edges"), bridged


def _coloured(edges: DataFrame) -> DataFrame:
    """``cluster_id, node, colour``: the largest node that reaches each node, itself included."""
    colours = edges.select("cluster_id", F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("colour", F.col("node"))
    while True:
        passed = colours.withColumnRenamed("node", "src").join(edges, ["cluster_id", "src"]).select("cluster_id", F.col("dst").alias("node"), "colour")
        new = materialize(colours.withColumn("old", F.col("colour")).unionByName(passed.withColumn("old", F.lit(None).cast("bigint")))
                          .groupBy("cluster_id", "node").agg(F.max("colour").alias("colour"), F.max("old").alias("old")), "graph-colours")
        colours = new.drop("old")
        if new.where("colour <> old").isEmpty():
            return colours


def _groups_of(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """``cluster_id, node, group``: the nodes that reach the node of their colour over at least one edge of that colour."""
    inner = materialize(edges.join(colours.withColumnRenamed("node", "src"), ["cluster_id", "src"])
                        .join(colours.withColumnRenamed("node", "dst"), ["cluster_id", "dst", "colour"]).select(*EDGE, "colour"), "graph-inner")
    found = frontier = materialize(inner.where("dst = colour").select("cluster_id", F.col("src").alias("node"), "colour").distinct(), "graph-group")
    while not frontier.isEmpty():
        back = inner.join(frontier.withColumnRenamed("node", "dst"), ["cluster_id", "dst", "colour"]) \
            .select("cluster_id", F.col("src").alias("node"), "colour").distinct()
        frontier = materialize(back.join(found, ["cluster_id", "node", "colour"], "left_anti"), "graph-group")
        found = found.unionByName(frontier)
    return found.withColumnRenamed("colour", "group")


def cyclic_groups(edges: DataFrame) -> DataFrame:
    """``cluster_id, node, group``: every node on a cycle of the edges ``cluster_id, src, dst``, with a name of its group."""
    edges = materialize(edges.select(*EDGE).distinct(), "graph-edges")
    bridged, left = [], edges.count()
    while left:
        smaller, nodes = shrink(edges, len(bridged))
        before, left = left, smaller.count()
        edges = smaller
        if left == before:
            break
        bridged.append(nodes)
    groups = edges.select("cluster_id", F.col("src").alias("node"), F.col("src").alias("group")).limit(0)
    while not edges.isEmpty():
        found = materialize(_groups_of(edges, _coloured(edges)), "graph-groups")
        groups = groups.unionByName(found)
        named = found.select("cluster_id", "node")
        edges = materialize(edges.join(named.withColumnRenamed("node", "src"), ["cluster_id", "src"], "left_anti")
                            .join(named.withColumnRenamed("node", "dst"), ["cluster_id", "dst"], "left_anti").select(*EDGE), "graph-edges")
    for nodes in reversed(bridged):
        before, after = (groups.withColumnRenamed("node", c) for c in ("came_from", "goes_to"))
        again = nodes.join(before, ["cluster_id", "came_from"]).join(after, ["cluster_id", "goes_to", "group"]).select("cluster_id", "node", "group")
        groups = materialize(groups.unionByName(again), "graph-groups")
    return groups
