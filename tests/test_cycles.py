"""Strongly connected groups against mutual reachability, on made-up graphs."""

from __future__ import annotations

import random

import pytest

from grantlens.operators.cycles import cyclic_groups


def _found(spark, edges):
    rows = cyclic_groups(spark.createDataFrame([("c", *e) for e in edges] + [("other", 1, 2)], "cluster_id string, src long, dst long")).collect()
    groups = {}
    for r in rows:
        assert r.cluster_id == "c"
        groups.setdefault(r.group, set()).add(r.node)
    assert sum(map(len, groups.values())) == len(rows)
    return {frozenset(g) for g in groups.values()}


def _expected(edges):
    reach = set(edges)
    while more := {(a, d) for a, b in reach for c, d in edges if b == c} - reach:
        reach |= more
    return {frozenset({b for a2, b in reach if a2 == a and (b, a) in reach}) for a, b in reach if a == b}


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(1, 2), (2, 1)], [(1, 2), (2, 3), (3, 4)], [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (6, 7)],
    [(0, i) for i in range(1, 9)] + [(i, 0) for i in range(1, 9)], [(1, 1), (1, 2), (2, 3), (3, 3), (3, 3)]])
def test_small_graphs(spark, edges):
    assert _found(spark, edges) == _expected(edges)


def test_random_graphs(spark):
    pick = random.Random(1)
    edges = [(100 * g + pick.randrange(9), 100 * g + pick.randrange(9)) for g in range(25) for _ in range(3 + g // 2)]
    assert _found(spark, edges) == _expected(edges)


def test_a_ring_of_ten_thousand_roles_with_a_long_tail(spark):
    n = 10_000
    ring = [(i, (i + 1) % n) for i in range(n)]
    assert _found(spark, ring + [(n + i, n + i + 1) for i in range(3000)] + [(5, n)]) == {frozenset(range(n))}
