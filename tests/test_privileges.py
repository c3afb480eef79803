"""Privilege rules on small hand-built catalogs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from grantlens.functions.acl import explode_acl, parse_item, parse_items
from grantlens.operators import roles, scope
from grantlens.operators.cycles import cyclic_groups
from grantlens.operators.privileges import Access
from tests.builders import C, catalog, df, role, sent_whole, validate_request


def _db(owner=10, acl=None):
    return dict(cluster_id=C, db_name="app", owner_oid=owner, is_template=False, allow_conn=True, acl=acl,
                extensions=[])


def _schema(oid, name, acl=None, owner=10):
    return dict(cluster_id=C, db_name="app", schema_oid=oid, schema_name=name, owner_oid=owner, acl=acl)


def _table(oid, name, schema_oid=100, acl=None, kind="r", owner=10):
    return dict(cluster_id=C, db_name="app", rel_oid=oid, schema_oid=schema_oid, rel_name=name, rel_kind=kind,
                owner_oid=owner, acl=acl)


def test_acl_text_quoted_names_public_and_grant_option(spark):
    rows = spark.createDataFrame([(1, ['"a=b"=r*w/admin', "=r/admin", 'x=m/"we""ird"'])], "id int, acl array<string>")
    got = {(r.grantee, r.grantor, r.privilege, r.is_grantable) for r in explode_acl(rows).collect()}
    assert got == {("a=b", "admin", "SELECT", True), ("a=b", "admin", "UPDATE", False),
                   ("PUBLIC", "admin", "SELECT", False), ("x", 'we"ird', "m", False)}


def test_null_or_empty_acl_gives_no_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "id int, acl array<string>")
    assert explode_acl(rows).count() == 0


def test_role_list_is_trimmed_deduplicated_and_case_kept(spark):
    req = validate_request(spark, 1, " b, a,,a ,A")
    assert sorted(r.role_name for r in scope.target_roles(req).collect()) == ["A", "a", "b"]


def test_schema_filter_underscore_is_a_wildcard(spark):
    cat = catalog(spark, roles=[role(10, "admin", is_super=True)], databases=[_db()],
                  schemas=[_schema(1, "pg"), _schema(2, "pgbouncer"), _schema(3, "pg_temp_1"), _schema(4, "PG_x"),
                           _schema(5, "information_schema")])
    s = scope.audit_scope(validate_request(spark, 1, "admin"), cat.databases)
    names = sorted(r.schema_name for r in scope.target_schemas(s, cat.schemas).collect())
    assert names == ["PG_x", "pg"]


def test_inheritance_stops_at_a_noinherit_role(spark):
    # a -> b -> c; b does not inherit, so a gets b's grants but not c's.
    cat = catalog(
        spark,
        roles=[role(10, "admin", is_super=True), role(1, "a"), role(2, "b", inherit=False), role(3, "c")],
        members=[dict(cluster_id=C, member_oid=1, parent_oid=2), dict(cluster_id=C, member_oid=2, parent_oid=3)],
        databases=[_db(acl=[])], schemas=[_schema(100, "s", acl=[])],
        relations=[_table(1000, "t1", acl=["b=r/admin"]), _table(1001, "t2", acl=["c=r/admin"])])
    a = Access(cat, validate_request(spark, 1, "a"))
    got = {(r.object_oid, r.privilege) for r in a.effective_privileges().filter("object_type = 'relation'").collect()}
    assert got == {(1000, "SELECT")}


def test_closure_handles_cycles_and_diamonds(spark):
    cat = catalog(spark, roles=[role(1, "a"), role(2, "b"), role(3, "c"), role(4, "d")],
                  members=[dict(cluster_id=C, member_oid=1, parent_oid=2), dict(cluster_id=C, member_oid=1, parent_oid=3),
                           dict(cluster_id=C, member_oid=2, parent_oid=4), dict(cluster_id=C, member_oid=3, parent_oid=4),
                           dict(cluster_id=C, member_oid=4, parent_oid=1), dict(cluster_id=C, member_oid=4, parent_oid=1)])
    closure = roles.role_closure(cat.roles, cat.members)
    rows = [(r.role_name, r.principal) for r in closure.collect()]
    assert len(rows) == len(set(rows)) == 16
    cycles = {(r.role_name, r.cycle_size) for r in roles.membership_cycles(cat.roles, cat.members).collect()}
    assert cycles == {("a", 4), ("b", 4), ("c", 4), ("d", 4)}


def test_cycle_search_keeps_cycles_and_peels_chains(spark):
    # 1 -> 2 -> 3 -> 2 (a cycle of two fed by a chain), 4 -> 4 (a self-edge), 5 -> 6 -> 7 (a chain).
    pairs = [(1, 2), (2, 3), (3, 2), (4, 4), (5, 6), (6, 7), (3, 7)]
    cat = catalog(spark, roles=[role(i, f"r{i}") for i in range(1, 8)],
                  members=[dict(cluster_id=C, member_oid=m, parent_oid=p) for m, p in pairs])
    groups = {r.node: r.group for r in cyclic_groups(roles.membership_edges(cat.roles, cat.members, False)).collect()}
    assert {(m, p) for m, p in pairs if m in groups and groups[m] == groups.get(p)} == {(2, 3), (3, 2), (4, 4)}
    assert set(groups) == {2, 3, 4}
    cycles = {(r.role_name, r.cycle_size) for r in roles.membership_cycles(cat.roles, cat.members).collect()}
    assert cycles == {("r2", 2), ("r3", 2), ("r4", 1)}


def test_summary_equals_aggregated_matrix(spark, sf_small):
    from grantlens.jobs import audit
    summary = audit.table_privilege_summary(spark, sf_small)
    matrix = audit.table_privileges(spark, sf_small)
    flags = ["can_select", "can_insert", "can_update", "can_delete", "can_truncate", "can_references", "can_trigger"]
    agg = matrix.groupBy("request_id", "db_name", "role_name", "schema_name").agg(
        F.count(F.lit(1)).alias("table_count"), *[F.count_if(c).alias(c) for c in flags])
    cols = ["request_id", "db_name", "role_name", "schema_name", "table_count", *flags]
    got = sorted(tuple(r) for r in summary.select(*cols).collect())
    want = sorted(tuple(r) for r in agg.select(*cols).collect())
    assert got == want and len(got) > 0


def test_summary_plan_has_no_product_and_no_python(spark, sf_small):
    from grantlens.jobs import audit
    plan = audit.table_privilege_summary(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_changing_one_cluster_leaves_others_alone(spark):
    other = "db2.test:5432"
    base_rows = [role(1, "a"), dict(role(1, "a"), cluster_id=other)]
    cat1 = catalog(spark, roles=base_rows)
    cat2 = catalog(spark, roles=base_rows + [dict(role(2, "b"), cluster_id=other)])
    def rows(cat):
        return {tuple(r) for r in roles.role_closure(cat.roles, cat.members).filter(F.col("cluster_id") == C).collect()}
    assert rows(cat1) == rows(cat2)


def test_repeated_export_rows_change_nothing(spark):
    tables = dict(roles=[role(10, "admin", is_super=True), role(1, "a")], databases=[_db()],
                  schemas=[_schema(100, "s", acl=["a=r/admin"])],
                  relations=[_table(1000, "t", acl=["a=r/admin"])])
    once = Access(catalog(spark, **tables), validate_request(spark, 1, "a")).effective_privileges()
    twice = Access(catalog(spark, **{k: v + v for k, v in tables.items()}),
                   validate_request(spark, 1, "a")).effective_privileges()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert df(spark, "catalog_roles", tables["roles"]).count() == 2


def test_chains_and_cycles_of_any_length(spark):
    from grantlens.operators.roles import membership_cycles, role_closure
    edge = lambda a, b: dict(cluster_id=C, member_oid=a, parent_oid=b)
    chain = catalog(spark, roles=[role(i, f"r{i}") for i in range(201)], members=[edge(i, i + 1) for i in range(200)])
    assert role_closure(chain.roles, chain.members).count() == 201 * 202 // 2
    ring = catalog(spark, roles=[role(i, f"r{i}") for i in range(100)], members=[edge(i, (i + 1) % 100) for i in range(100)])
    assert [r.cycle_size for r in membership_cycles(ring.roles, ring.members).collect()] == [100] * 100


def _audited(spark):
    cat = catalog(spark, roles=[role(10, "postgres", is_super=True), role(20, "ann"), role(21, "bob")], databases=[_db()],
                  schemas=[_schema(100, "public")], relations=[_table(1, "t", acl=["ann=r/postgres"])])
    return Access(cat, validate_request(spark, 1, "ann,bob,postgres"))


def test_provenance_sends_no_objects_or_holders_whole(spark):
    held = _audited(spark).privilege_provenance()
    assert not sent_whole(held, "object_oid") and not sent_whole(held, "grantee")
    assert [(r.role_name, r.privilege, r.via) for r in held.where("object_type = 'relation'").collect()] == [("ann", "SELECT", "ann")]


def test_effective_privileges_send_no_objects_whole(spark):
    held = _audited(spark).effective_privileges()
    assert not sent_whole(held, "object_oid")
    assert {(r.role_name, r.privilege) for r in held.where("object_type = 'relation' and role_name <> 'postgres'").collect()} == {("ann", "SELECT")}


def test_items_of_an_acl_read_as_single_items(spark):
    # Items made up for the test, some of them malformed.
    acl = ["ann=r*w/postgres", "=r/postgres", '""=r/postgres', '"a=""b/"=U/"p q"', "no item", None]
    row = spark.createDataFrame([(acl,)], "acl array<string>").select(
        parse_items(F.col("acl")).alias("all"), F.transform("acl", parse_item).alias("each")).first()
    assert [(p.grantee, p.letters) for p in row["all"] if p.ok] == [(p.grantee, p.letters) for p in row["each"] if p.ok]
    assert [p.ok for p in row["all"]] == [True, True, True, True, False, None]
