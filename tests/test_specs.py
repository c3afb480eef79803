"""Spec decoding, validation, flat requests, reconciliation and credential rules.

Hosts, names and passwords below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from grantlens.operators import rules
from grantlens.operators import specs as spec_ops
from grantlens.sources.specs import spec_scan
from tests.builders import df

NOW = dt.datetime(2026, 1, 1)

EXAMPLE = {
    "host": "db9.test", "port": "5432", "user": "admin", "password": "made-up-secret", "database": "shop",
    "schemas": ["sales", "stock"],
    "roles": [{"name": "ops", "password": "pw-1", "type": "dba"},
              {"name": "api", "password": "pw-2", "type": "app", "conn_limit": 0},
              {"name": "report", "password": "pw-3", "type": "ro"}],
    "extensions": ["pgcrypto", "citext", "pg_trgm"],
    "grants": ["usage", "select", "insert", "update", "delete", "execute"],
    "search_path": "sales, stock", "environment": "qa", "dry_run": True,
}

EXAMPLE_YAML = """# desired state
host: db9.test
port: 5432
user: admin
password: made-up-secret
database: shop
schemas: [sales, stock]
roles:
  - {name: ops, password: pw-1, type: dba}
  - {name: api, password: pw-2, type: app, conn_limit: 0}
  - {name: report, password: pw-3, type: ro}
extensions: [pgcrypto, citext, pg_trgm]
grants: [usage, select, insert, update, delete, execute]
search_path: "sales, stock"
environment: qa
dry_run: true
"""


def _files(spark, items):
    return df(spark, "spec_files", [dict(path=p, body=b, modified_ts=NOW) for p, b in items])


def test_yaml_and_json_forms_agree_and_hide_passwords(spark):
    scanned = spec_scan(_files(spark, [("a/one.yaml", EXAMPLE_YAML), ("a/one.JSON", json.dumps(EXAMPLE))]))
    rows = {r.format: r for r in scanned.collect()}
    assert rows["yaml"].parse_ok and rows["json"].parse_ok
    strip = lambda r: {k: v for k, v in r.asDict(recursive=True).items() if k not in ("spec_id", "format")}
    assert strip(rows["yaml"]) == strip(rows["json"])
    assert rows["yaml"].port == "5432"
    text = str([r.asDict(recursive=True) for r in scanned.collect()])
    assert "made-up-secret" not in text and "pw-1" not in text


def test_unreadable_files(spark):
    scanned = spec_scan(_files(spark, [
        ("x/a.txt", json.dumps(EXAMPLE)), ("x/b.json", '{"host": "h", '), ("x/c.yaml", "- just\n- a list\n"),
        ("x/d.json", json.dumps(dict(EXAMPLE, schemas="notalist"))), ("x/e.yml", "a: 1\n---\nb: 2\n")]))
    got = {r.spec_id: (r.format, r.parse_ok, r.host) for r in scanned.collect()}
    assert got == {"x/a.txt": (None, False, None), "x/b.json": ("json", False, None),
                   "x/c.yaml": ("yaml", False, None), "x/d.json": ("json", False, None),
                   "x/e.yml": ("yaml", False, None)}


def test_defaults_and_limits(spark):
    spec = dict(EXAMPLE, port="", environment=" QA ", roles=[
        {"name": " r1 ", "password": "p", "type": "ro"}, {"name": "a1", "password": "p", "type": ""},
        {"name": "d1", "password": "p", "type": "dba", "conn_limit": 5}])
    norm = spec_ops.spec_normalize(spec_scan(_files(spark, [("s.json", json.dumps(spec))]))).collect()
    got = [(r.role_ordinal, r.port, r.environment, r.role_name, r.role_type, r.conn_limit) for r in norm]
    assert got == [(0, "5432", "qa", "r1", "ro", 10), (1, "5432", "qa", "a1", "app", -1),
                   (2, "5432", "qa", "d1", "dba", 5)]


def test_validation_order_and_first_failure(spark):
    spec = dict(EXAMPLE, host="  ", grants=["select", " ", "truncate"],
                roles=[{"name": "x", "password": " ", "type": "readonly"}])
    rows = spec_ops.spec_validate(spec_scan(_files(spark, [("v.json", json.dumps(spec))]))).collect()
    got = [(r.ordinal, r.rule, r.subject, r.is_first) for r in sorted(rows, key=lambda r: r.ordinal)]
    assert got == [(1, "host_required", None, True), (2, "role_password_empty", "x", False),
                   (3, "role_type_invalid", "x", False), (4, "grant_invalid", "truncate", False)]


def _request(spark, rid, roles, **kw):
    base = dict(request_id=rid, requested_ts=NOW, tool="create", host="db9.test", port="5432", user="admin",
                password="", database="shop", roles=roles, schemas="sales, stock", extensions="", grants="select",
                search_path="", environment="", dry_run=True, rules_file=None)
    base.update(kw)
    return base


def test_flat_role_items(spark):
    reqs = df(spark, "tool_requests", [_request(spark, 1, "a"), _request(spark, 2, "a:p"),
                                       _request(spark, 3, "a:p: RO "), _request(spark, 4, "a:p:"),
                                       _request(spark, 5, "a:p:ro:x")])
    got = {r.request_id: (r.parse_ok, r.roles and [(x.name, x.type, x.conn_limit) for x in r.roles])
           for r in spec_ops.spec_from_flat(reqs).collect()}
    assert got == {1: (False, None), 2: (True, [("a", "app", -1)]), 3: (True, [("a", "ro", 10)]),
                   4: (False, None), 5: (True, [("a", "ro", 10)])}


def _valid(spark, spec):
    return spec_ops.valid_specs(spec_scan(_files(spark, [("ex.json", json.dumps(spec))])))


def test_first_rule_line_wins_even_if_less_specific(spark):
    body = "# comment\n*:*:*:*:pw1\r\ndb9.test:5432:shop:admin:pw:with:colons\n  \nshort:line\n"
    files = df(spark, "pass_files", [dict(file_id=7, owner="ops", body=body)])
    ends = spark.createDataFrame([(1, 7, "db9.test", "5432", "shop", "admin"), (2, 8, "h", "1", "d", "u")],
                                 "request_id long, file_id long, host string, port string, database string, user string")
    got = {r.request_id: r.line_no for r in rules.rule_first_match(ends, files).collect()}
    assert got == {1: 2, 2: None}
    lint = rules.credential_rule_lint(files).collect()[0]
    assert (lint.lines, lint.blank, lint.comments, lint.malformed, lint.rules, lint.wildcard_rules) == (6, 2, 1, 1, 2, 1)
