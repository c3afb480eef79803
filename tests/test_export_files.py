"""The data source over a folder of made-up export files."""

from __future__ import annotations

import json

import pytest

from grantlens.sources.export_files import ExportReader, register


@pytest.fixture
def folder(tmp_path):
    body = lambda *names: json.dumps({"roles": [{"oid": i, "name": n} for i, n in enumerate(names)], "members": []})
    files = {"a.test%3A1.json": body("é", "y"), "b.test%3A1.json": body("z"), "broken.json": body("x")[:-5], "other.json": "[1]", "none.json": "{}",
             "binary.json": b"\xff\xfe", "notes.txt": "no export"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    return str(tmp_path)


def test_broken_files_are_rows_and_the_rest_is_read(spark, folder):
    register(spark)
    rows = spark.read.format("cluster_exports").load(folder).collect()
    assert {(r.cluster_id, r.list_name, json.loads(r.entry)["name"]) for r in rows if r.error is None} == {
        ("a.test:1", "roles", "é"), ("a.test:1", "roles", "y"), ("b.test:1", "roles", "z")}
    assert sorted(r.cluster_id for r in rows if r.error) == ["binary", "broken", "none", "other"]


@pytest.mark.parametrize("condition, found, partitions", [
    ("cluster_id = 'b.test:1'", ["z"], 1), ("cluster_id in ('a.test:1', 'b.test:1') and entry like '%\"y\"%'", ["y"], 2), ("cluster_id = 'unknown'", [], 1)])
def test_a_filter_on_the_cluster_opens_its_file_alone(spark, folder, condition, found, partitions):
    register(spark)
    rows = spark.read.format("cluster_exports").load(folder).where(condition)
    assert [json.loads(r.entry)["name"] for r in rows.collect()] == found
    assert rows.rdd.getNumPartitions() == partitions


def test_other_conditions_are_left_to_spark(folder):
    assert list(ExportReader(folder).pushFilters(["something else"])) == ["something else"]
    assert len(ExportReader(folder).partitions()) == 6
