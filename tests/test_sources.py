"""Catalog sink and per-cluster export reading; spec ingestion sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from grantlens.jobs import fleet
from grantlens.model import CATALOG_TABLES, SCHEMAS
from grantlens.sources.catalog import scan_report
from grantlens.sources.loads import load_exports, read_catalog, read_current, write_catalog
from grantlens.sources.specs import spec_scan
from grantlens.operators.specs import write_ingested
from tests.builders import C, catalog, df, role


def test_scan_report_counts_read_and_distinct_rows(spark):
    rows = [role(1, "a"), role(1, "a"), role(2, "b"), dict(role(1, "a"), cluster_id="other:1")]
    report = {(r.cluster_id, r.table_name): (r.rows_read, r.rows_kept)
              for r in scan_report({"catalog_roles": df(spark, "catalog_roles", rows)}).collect()}
    assert report == {(C, "catalog_roles"): (3, 2), ("other:1", "catalog_roles"): (1, 1)}


def test_reload_replaces_only_the_clusters_present(spark):
    out = tempfile.mkdtemp(prefix="catalog-sink-")
    first = catalog(spark, roles=[role(1, "a"), dict(role(1, "x"), cluster_id="other:1")])
    write_catalog(first, out)
    second = catalog(spark, roles=[role(1, "a2"), role(2, "b")])
    write_catalog(second, out)
    back = read_catalog(spark, out).roles
    got = sorted((r.cluster_id, r.role_name) for r in back.collect())
    assert got == [(C, "a2"), (C, "b"), ("other:1", "x")]


def test_reload_leaves_no_revoked_membership(spark):
    out = tempfile.mkdtemp(prefix="catalog-sink-")
    edge = dict(cluster_id=C, member_oid=1, parent_oid=2)
    write_catalog(catalog(spark, roles=[role(1, "a"), role(2, "b")], members=[edge, dict(edge, cluster_id="other:1")]), out)
    write_catalog(catalog(spark, roles=[role(1, "a"), role(2, "b")]), out)
    assert [r.cluster_id for r in read_catalog(spark, out).members.collect()] == ["other:1"]


def test_scan_job_writes_distinct_rows_by_cluster(spark, sf_small, tmp_path):
    report = fleet.catalog_scan(spark, sf_small, str(tmp_path)).collect()
    assert (tmp_path / "catalog_roles.parquet" / "cluster_id=core-main.fleet.test%3A5432").exists()
    for name in CATALOG_TABLES:
        stored, kept = read_current(spark, str(tmp_path), name), {r.cluster_id: r.rows_kept for r in report if r.table_name == name}
        assert stored.schema.simpleString() == SCHEMAS[name].simpleString()
        assert {r.cluster_id: r["count"] for r in stored.groupBy("cluster_id").count().collect()} == kept


def test_many_small_clusters_are_written_by_many_tasks(spark, tmp_path):
    roles = [role(1, "a", cluster_id=f"c{i}") for i in range(40)]
    write_catalog(catalog(spark, roles=roles), str(tmp_path))
    tasks = {re.match(r"part-(\d+)", p.name)[1] for p in tmp_path.glob("catalog_roles.parquet/*/*/*.parquet")}
    assert len(tasks) > 4 and read_catalog(spark, str(tmp_path)).roles.count() == 40


def test_scan_report_seeks_copies_no_second_time(spark, sf_small, tmp_path):
    # It reads clusters and numbers of copies, no other columns of a catalog row.
    plan = fleet.catalog_scan(spark, sf_small, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "rel_name" not in plan and "role_name" not in plan


def test_scan_job_refuses_a_table_without_a_declared_column(spark, tmp_path):
    catalog(spark).roles.drop("inherit").write.parquet(f"{tmp_path}/catalog_roles.parquet")
    with pytest.raises(ValueError, match="catalog_roles does not have: inherit boolean"):
        fleet.catalog_scan(spark, str(tmp_path))


def test_exports_load_alike_in_any_order(spark):
    # Made-up exports: the newest readable one of each cluster counts.
    body = lambda names, edges: json.dumps({"roles": [{"oid": i, "name": n} for i, n in enumerate(names)],
                                            "members": [{"member": a, "parent": b} for a, b in edges], "relations": []})
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(1, "a:1", day(1), body("xyx", [(0, 1)])), (2, "a:1", day(2), body("xy", [])), (3, "a:1", day(3), body("x", [])[:-9]),
            (4, "b:1", day(1), body("z", [(0, 0), (0, 0)])), (5, "b:1", day(2), '{"roles": [], "members": []}'),
            (6, "b:1", day(3), '{"roles": {}, "members": [], "relations": []}'), (7, "c:1", day(1), "[]")]
    table = df(spark, "catalog_exports", [dict(zip(("export_id", "cluster_id", "exported_ts", "body"), r)) for r in rows])
    once, parts = (tempfile.mkdtemp(prefix="exports-") for _ in range(2))
    report = {r.export_id: tuple(r)[2:] for r in load_exports(table, once).collect()}
    bad = ("unreadable", None, None, None)
    assert report == {1: ("superseded", 3, 1, 0), 2: ("current", 2, 0, 0), 3: bad, 4: ("current", 1, 1, 0), 5: bad, 6: bad, 7: bad}
    for n in (2, 3, 1):
        load_exports(table, parts, day=day(n).date())
    for name in ("roles", "members"):
        got = [sorted(map(tuple, read_current(spark, out, name).collect()), key=repr) for out in (once, parts)]
        assert got[0] == got[1] and len(got[0]) == {"roles": 3, "members": 1}[name]


@pytest.mark.parametrize("body, counts", [
    ('{"roles": [], "members": [], "relations": []} more', None),
    ('{"roles": [], "members": [], "relations": []}{}', None),
    ('{"roles": [], "members": [], "relations": []},{}', None),
    ('{"roles": [], "members": [], "relations": []}]', None),
    ('{"roles": null, "members": [], "relations": []}', None),
    ("", None), (None, None),
    # An entry of the wrong type spoils itself alone; entries differing in any field, declared or not, are two.
    (' {"roles": [{"oid": "x", "name": "a"}, {"oid": 1, "name": "b", "z": 1}, {"name": "b", "oid": 1, "z": 2}, {"z": 2, "oid": 1, "name": "b"}],'
     ' "members": [], "relations": [], "extra": 1}\n', (3, 0, 0))])
def test_only_whole_exports_are_readable(spark, body, counts):
    table = df(spark, "catalog_exports", [dict(export_id=1, cluster_id="a:1", exported_ts=dt.datetime(2026, 1, 1), body=body)])
    out = tempfile.mkdtemp(prefix="exports-")
    row = load_exports(table, out).first()
    assert tuple(row)[2:] == (("current", *counts) if counts else ("unreadable", None, None, None))
    if counts:
        assert {(r.oid, r.name) for r in read_current(spark, out, "roles").collect()} == {(None, "a"), (1, "b")}


def test_ingestion_writes_valid_and_rejected_without_passwords(spark):
    # Secrets below are made up for the test.
    spec = {"host": "h.test", "user": "u", "password": "top-secret-1", "database": "d",
            "roles": [{"name": "r", "password": "top-secret-2", "type": "ro"}]}
    files = df(spark, "spec_files", [
        dict(path="ok.json", body=json.dumps(spec), modified_ts=None),
        dict(path="bad.json", body=json.dumps(dict(spec, grants=["truncate"])), modified_ts=None),
        dict(path="junk.txt", body="x", modified_ts=None)])
    out = tempfile.mkdtemp(prefix="ingest-")
    write_ingested(spec_scan(files), os.path.join(out, "valid"), os.path.join(out, "rejected"))
    valid = spark.read.parquet(os.path.join(out, "valid"))
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert [r.spec_id for r in valid.collect()] == ["ok.json"]
    assert sorted((r.spec_id, r.reason) for r in rejected.collect()) == [("bad.json", "grant_invalid"),
                                                                        ("junk.txt", "unreadable")]
    text = " ".join(str(r) for r in valid.collect() + rejected.collect())
    assert "top-secret" not in text
    assert valid.filter(F.col("cluster_id") == "h.test:5432").count() == 1
