"""Role bitmaps, closures under changing edges, and access changes between exports, on small made-up catalogs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from grantlens.operators.access_changes import access_changes
from grantlens.operators.reach import table_reach
from grantlens.operators.roles import update_closure
from grantlens.sources.loads import read_exports
from tests.builders import C, catalog, df, role, sent_whole

DAY = dt.datetime(2026, 1, 1)


def _db(acl=None, owner=10, **more):
    return dict(cluster_id=C, db_name="app", owner_oid=owner, is_template=False, allow_conn=True, acl=acl, extensions=[]) | more


def _schema(oid, acl=None, owner=10, name="s"):
    return dict(cluster_id=C, db_name="app", schema_oid=oid, schema_name=name, owner_oid=owner, acl=acl)


def _table(oid, acl=None, owner=10, schema_oid=100, kind="r"):
    return dict(cluster_id=C, db_name="app", rel_oid=oid, schema_oid=schema_oid, rel_name=f"t{oid}", rel_kind=kind, owner_oid=owner, acl=acl)


def _member(child, parent, inherit=None):
    return dict(cluster_id=C, member_oid=child, parent_oid=parent, inherit_option=inherit)


def _reach(spark, **tables):
    return {r.rel_oid: (r.readers, r.writers) for r in table_reach(catalog(spark, **tables)).collect()}


def test_reach_counts_login_roles_with_every_step_open(spark):
    # admin (super), ann and bob log in; team is a group of ann and bob, in a cycle with crew.
    roles = [role(10, "admin", is_super=True), role(1, "ann"), role(2, "bob"), role(3, "team", can_login=False),
             role(4, "crew", can_login=False), role(5, "PUBLIC"), role(10, "admin", is_super=True)]
    members = [_member(1, 3), _member(2, 3, inherit=False), _member(3, 4), _member(4, 3)]
    found = _reach(
        spark, roles=roles, members=members, databases=[_db(), _db(db_name="off", allow_conn=False)],
        schemas=[_schema(100, acl=["=U/admin"]), _schema(101, acl=["ann=U/admin"], name="t"), _schema(102, name="pg_x")],
        relations=[_table(1, ["team=r/admin", "bob=w*/admin"]), _table(2, ["crew=d/admin", "crew=r/admin", "ann=r/admin"]), _table(3, []),
                   _table(4, owner=2), _table(5, ["=r/admin"]), _table(6, ["=ra/admin"], schema_oid=101), _table(7, ["=r/admin"], schema_oid=102),
                   _table(8, ["=r/admin"], kind="v"), _table(9, ['"PUBLIC"=r/admin']), _table(1, ["team=r/admin", "bob=w*/admin"])])
    assert found == {1: (2, 2), 2: (2, 2), 3: (1, 1), 4: (2, 2), 5: (4, 1), 6: (2, 2), 9: (2, 1)}


def test_reach_through_built_in_roles_and_database_ownership(spark):
    roles = [role(10, "admin", is_super=True), role(1, "owner"), role(2, "of_owner"), role(3, "reader"), role(4, "writer"),
             role(6171, "pg_database_owner", can_login=False), role(6181, "pg_read_all_data", can_login=False),
             role(6182, "pg_write_all_data", can_login=False)]
    members = [_member(2, 1), _member(3, 6181), _member(4, 6182)]
    tables = dict(roles=roles, members=members, schemas=[_schema(100, owner=6171)], relations=[_table(1, owner=6171), _table(2, [])])
    assert _reach(spark, databases=[_db(owner=1)], **tables) == {1: (4, 4), 2: (2, 2)}
    assert _reach(spark, databases=[_db(acl=["reader=c/admin"], owner=1)], **tables) == {1: (2, 1), 2: (2, 1)}


def test_reach_of_more_roles_than_one_bitmap_holds(spark):
    many = spark.range(40_000).select(F.lit(C).alias("cluster_id"), (F.col("id") + 100).alias("role_oid"), F.concat(F.lit("u"), "id").alias("role_name"),
                                      F.lit(-1).alias("conn_limit"), F.lit(True).alias("can_login"), (F.col("id") == 39_999).alias("is_super"),
                                      *(F.lit(False).alias(c) for c in ("inherit", "create_db", "create_role", "replication", "bypass_rls")))
    small = catalog(spark, databases=[_db()], schemas=[_schema(1, acl=["=U/u1"])], relations=[_table(1, ["=r/u1", "u3=w/u1", "u39000=a/u1"], schema_oid=1)])
    cat = type(small)(**{**vars(small), "roles": many})
    assert [(r.readers, r.writers) for r in table_reach(cat).collect()] == [(40_000, 3)]


def test_no_plan_pairs_roles_with_tables(spark):
    plan = table_reach(catalog(spark, roles=[role(1, "a")]))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "Python" not in plan


def _closure(nodes, edges):
    reached = {(n, n) for n in nodes}
    while more := {(a, d) for a, b in reached for c, d in edges if b == c} - reached:
        reached |= more
    return reached


def _updated(spark, nodes, before, after, new_nodes=None):
    rows = lambda pairs, names: spark.createDataFrame([("c", a, b) for a, b in pairs], f"cluster_id string, {names}")
    roots = spark.createDataFrame([("c", n) for n in new_nodes or nodes], "cluster_id string, root int")
    found = update_closure(rows(_closure(nodes, before), "root int, node int"), rows(before, "src int, dst int"), rows(after, "src int, dst int"), roots)
    pairs = [(r.root, r.node) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_a_cycle_does_not_keep_itself_alive(spark):
    cycle = {(1, 2), (2, 3), (3, 2), (3, 4)}
    assert _updated(spark, range(1, 5), cycle, cycle - {(1, 2)}) == {(1, 1), (2, 2), (3, 3), (4, 4), (2, 3), (3, 2), (2, 4), (3, 4)}
    assert _updated(spark, range(1, 5), cycle, cycle - {(3, 2)}) == _closure(range(1, 5), cycle - {(3, 2)})


@pytest.mark.parametrize("seed", range(3))
def test_updated_closure_equals_a_new_one(spark, seed):
    pick = random.Random(seed)
    edges = lambda: {(pick.randrange(12), pick.randrange(12)) for _ in range(16)}
    before, more = edges(), edges()
    after = {e for e in before if pick.random() < 0.7} | {e for e in more if pick.random() < 0.3}
    after = {(a, b) for a, b in after if a and b}  # node 0 disappears, node 12 is new
    assert _updated(spark, range(12), before, after | {(3, 12)}, range(1, 13)) == _closure(range(1, 13), after | {(3, 12)})


def _body(logins, members=(), tables=(), groups=("g", "h")):
    """An export; the first login is a superuser."""
    names = [*logins, *groups]
    return json.dumps({
        "roles": [{"oid": i, "name": n, "login": n in logins, "super": i == 0, "inherit": True} for i, n in enumerate(names)],
        "members": [{"member": names.index(a), "parent": names.index(b), "inherit_option": None} for a, b in members],
        "relations": [{"db": "d", "oid": oid, "schema": "s", "name": "t", "kind": kind, "owner": 0, "acl": acl} for oid, kind, acl in tables]})


def _changes(spark, *bodies):
    rows = [dict(export_id=i, cluster_id="c:1", exported_ts=DAY + dt.timedelta(days=i), body=b) for i, b in enumerate(bodies)]
    found = access_changes(read_exports(df(spark, "catalog_exports", rows[::-1]))).collect()
    assert len(found) == len(set(found))
    return {(r.export_id, r.role_name, r.rel_oid, r.privilege, r.change) for r in found}


def test_only_what_no_other_way_gives_is_gained_or_lost(spark):
    table = [(1, "r", ["g=r/su", "h=r/su", "a=w/su"])]
    both, one = [("a", "g"), ("a", "h"), ("g", "h"), ("h", "g")], [("a", "h")]
    bodies = [_body(["su", "a"], both, table), _body(["su", "a"], one, table), _body(["su", "a"], [("g", "h"), ("h", "g")], table),
              "{broken", _body(["su", "a"], [("g", "h"), ("h", "g")], table), _body(["su", "a", "b"], [("b", "g")], table)]
    assert _changes(spark, *bodies) == {(2, "a", 1, "SELECT", "lost"), (5, "b", 1, "SELECT", "gained")}


def test_new_tables_and_public_grants(spark):
    old = _body(["su", "a"], [], [(1, "p", ["=r/su"]), (2, "v", ["a=r/su"])])
    new = _body(["su", "a"], [], [(1, "p", ["a=r/su"]), (2, "v", []), (3, "r", ["=a/su"])])
    everything = {"SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"}
    assert _changes(spark, old, new) == {(1, "su", 3, p, "gained") for p in everything} | {(1, "a", 3, "INSERT", "gained")}
    assert _changes(spark, old) == set() == _changes(spark)


def test_reach_sends_no_role_sets_whole(spark):
    found = table_reach(catalog(spark, roles=[role(1, "ann")], databases=[_db()], schemas=[_schema(100, acl=["=U/ann"])], relations=[_table(1, ["=r/ann"])]))
    assert not sent_whole(found, "read") and not sent_whole(found, "write")
    assert [(r.readers, r.writers) for r in found.collect()] == [(1, 0)]


def test_changes_send_no_held_privileges_whole(spark):
    rows = [dict(export_id=i, cluster_id="c:1", exported_ts=DAY + dt.timedelta(days=i), body=_body(["su", "a"], tables=[(1, "r", acl)]))
            for i, acl in enumerate((["a=r/su"], []))]
    found = access_changes(read_exports(df(spark, "catalog_exports", rows)))
    assert not sent_whole(found, "rel_oid")
    assert [(r.role_name, r.privilege, r.change) for r in found.collect()] == [("a", "SELECT", "lost")]
