"""Reports that compare specs with each other and with the catalog.  Hosts, names and passwords are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from grantlens.operators import specs as spec_ops
from grantlens.sources.specs import spec_scan
from tests.builders import catalog, df, role

CLUSTER = "h.test:5432"
DB = dict(cluster_id=CLUSTER, db_name="d")


def _specs(spark, **files):
    """Valid specs from ``name={changed fields}``; a role is ``name:type:limit``."""
    def body(changes):
        roles = [dict(zip(("name", "type", "conn_limit"), r.split(":")), password="made-up") for r in changes.pop("roles", [])]
        return json.dumps({"host": "H.test", "user": "u", "database": "d", "roles": [r | {"conn_limit": int(r["conn_limit"])} for r in roles]} | changes)
    rows = [dict(path=f"{name}.json", body=body(dict(changes)), modified_ts=None) for name, changes in files.items()]
    return spec_ops.valid_specs(spec_scan(df(spark, "spec_files", rows)))


def test_flat_requests_break_the_rules_of_spec_files(spark):
    plain = dict(requested_ts=dt.datetime(2026, 1, 1), tool="create", host="h", port="", user="u", password="", database="d", roles="r:made-up",
                 schemas="", extensions="", grants="", search_path="", environment="", dry_run=False, rules_file=None)
    rows = [plain | dict(request_id=1), plain | dict(request_id=2, host=" ", environment="test", roles=":made-up, r: :ro", grants="select, , drop"),
            plain | dict(request_id=3, roles="unreadable", host=""), plain | dict(request_id=4, tool="validate", host=""), plain | dict(request_id=5, database="")]
    found = [tuple(r) for r in spec_ops.flat_spec_validate(df(spark, "tool_requests", rows)).collect()]
    assert sorted(found) == [
        (2, 1, "host_required", None, True), (2, 2, "environment_invalid", None, False), (2, 3, "role_name_empty", "", False),
        (2, 4, "role_password_empty", "r", False), (2, 5, "grant_invalid", "drop", False), (5, 1, "database_required", None, True)]


def _small_catalog(spark):
    relation = lambda oid, kind, acl, owner=1: DB | dict(rel_oid=oid, schema_oid=1, rel_name=f"t{oid}", rel_kind=kind, owner_oid=owner, acl=acl)
    routine = lambda oid, kind: DB | dict(func_oid=oid, schema_oid=1, func_name="f", identity_args="", func_kind=kind, owner_oid=1, acl=["=X/su"])
    return catalog(
        spark, roles=[dict(role(1, "su"), cluster_id=CLUSTER), dict(role(2, "r"), cluster_id=CLUSTER)],
        databases=[DB | dict(owner_oid=1, is_template=False, allow_conn=True, acl=None, extensions=["citext"])],
        schemas=[DB | dict(schema_oid=1, schema_name="s", owner_oid=1, acl=["r=U/su"])],
        relations=[relation(1, "r", ["r=r/su"]), relation(2, "v", ["=r/su"]), relation(3, "S", None, owner=2), relation(4, "i", [])],
        functions=[routine(1, "f"), routine(2, "p")])
