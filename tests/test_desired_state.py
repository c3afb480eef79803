"""Spec files arriving in a folder, and grants that no spec declares.  Hosts, names and passwords are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from grantlens.jobs import specs as spec_jobs
from grantlens.operators.specs import valid_specs
from grantlens.operators.undeclared import undeclared_grants
from grantlens.sources.specs import spec_scan
from tests.builders import catalog, df, role

CLUSTER = "h.test:5432"


def _spec(**more):
    return {"host": "H.test", "user": "u", "password": "made-up-1", "database": "d", "schemas": ["s"],
            "roles": [{"name": "r", "password": "made-up-2", "type": "ro"}]} | more


FILES = {  # path: (age in days, body)
    "a/old.json": (90, json.dumps(_spec())),
    "a/new.yaml": (2, "host: h.test\nuser: u\ndatabase: d\nschemas: [t]\nroles: [{name: r, password: made-up-3}]\n"),
    "b/tie +%20.json": (2, json.dumps(_spec())),
    "newest-but-invalid.json": (1, json.dumps(_spec(grants=["truncate"]))),
    "newest-but-broken.json": (1, json.dumps(_spec())[:-3]),
    "not-text.yml": (1, b"host: \xff\xfe"),
    "notes.txt": (1, "made-up-4"),
    "other.json": (50, json.dumps(_spec(database="D "))),
}


def test_ingestion_job_writes_its_tables(spark, sf_small, tmp_path):
    statuses = [r.status for r in spec_jobs.spec_ingest(spark, sf_small, str(tmp_path)).collect()]
    written = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("valid_specs", "rejected_specs")}
    assert written["valid_specs"].count() == statuses.count("valid") > 0
    assert written["rejected_specs"].count() == len(statuses) - statuses.count("valid") > 0


def test_single_grants_are_matched_with_class_wide_rules(spark):
    key = dict(cluster_id=CLUSTER, db_name="d")
    relation = lambda oid, kind, acl, owner=10, schema=1: key | dict(rel_oid=oid, schema_oid=schema, rel_name=f"t{oid}", rel_kind=kind, owner_oid=owner, acl=acl)
    routine = lambda oid, kind, acl: key | dict(func_oid=oid, schema_oid=1, func_name="f", identity_args="", func_kind=kind, owner_oid=10, acl=acl)
    cat = catalog(
        spark, roles=[dict(role(i, n), cluster_id=CLUSTER) for i, n in ((10, "su"), (1, "r"), (2, "boss"))],
        schemas=[key | dict(schema_oid=1, schema_name="s", owner_oid=10, acl=["r=UC/su"]), key | dict(schema_oid=2, schema_name="free", owner_oid=10, acl=["r=C/su"])],
        relations=[relation(1, "r", ["r=rw/su", "r=w*/boss", "boss=arwdDxt/su", "=d/su", "stranger=r/su"]), relation(2, "r", ["r=w/r"], owner=1),
                   relation(3, "S", ["r=rU/su", "boss=U/su"]), relation(4, "r", ["r=w/su"], schema=2), relation(5, "r", None), relation(6, "i", ["boss=r/su"])],
        functions=[routine(1, "f", ["boss=X/su", "r=X/su"]), routine(2, "p", ["boss=X/su"])])

    def found(*specs):
        files = df(spark, "spec_files", [dict(path=f"{i}.json", body=json.dumps(s)) for i, s in enumerate(specs)])
        rows = undeclared_grants(valid_specs(spec_scan(files)), cat).collect()
        assert len(rows) == len(set(rows))
        return {(r.role_name, r.object_type, r.object_oid, r.privilege, r.is_grantable) for r in rows}

    boss = {"name": "boss", "password": "made-up-5", "type": "dba"}
    plain = found(_spec(grants=["usage"], roles=[*_spec()["roles"], boss]))
    assert plain == {("r", "schema", 1, "CREATE", False), ("r", "relation", 1, "UPDATE", True), ("r", "relation", 3, "USAGE", False),
                     ("r", "function", 1, "EXECUTE", False), ("boss", "relation", 6, "SELECT", False), ("boss", "function", 2, "EXECUTE", False)}
    # Another spec of the database declares for its own roles; "update" covers the sequence's USAGE too.
    assert found(_spec(grants=["usage"], roles=[*_spec()["roles"], boss]), _spec(grants=["update", "execute"])) == {
        x for x in plain if x[0] == "boss" or x[3] == "CREATE"}
    assert found(_spec(database="elsewhere")) == set()
