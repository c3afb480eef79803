"""Small catalog and request tables built inside tests (all names are made up for the tests)."""

from __future__ import annotations

import re

from grantlens.model import SCHEMAS
from grantlens.sources.catalog import Catalog

C = "db1.test:5432"


def df(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def role(oid, name, **attrs):
    base = dict(cluster_id=C, role_oid=oid, role_name=name, conn_limit=-1, can_login=True, is_super=False,
                inherit=True, create_db=False, create_role=False, replication=False, bypass_rls=False)
    base.update(attrs)
    return base


def catalog(spark, roles=(), members=(), databases=(), schemas=(), relations=(), functions=(), default_acls=()):
    return Catalog.from_tables({
        "catalog_roles": df(spark, "catalog_roles", list(roles)),
        "catalog_members": df(spark, "catalog_members", list(members)),
        "catalog_databases": df(spark, "catalog_databases", list(databases)),
        "catalog_schemas": df(spark, "catalog_schemas", list(schemas)),
        "catalog_relations": df(spark, "catalog_relations", list(relations)),
        "catalog_functions": df(spark, "catalog_functions", list(functions)),
        "catalog_default_acls": df(spark, "catalog_default_acls", list(default_acls)),
    })


def validate_request(spark, rid, roles, database="app", schemas=""):
    return df(spark, "tool_requests", [dict(
        request_id=rid, tool="validate", host="DB1.test", port="5432", user="admin", password="x",
        database=database, roles=roles, schemas=schemas, extensions="", grants="", search_path="",
        environment="", dry_run=False, rules_file=None)])


def sent_whole(rows, key: str) -> list[str]:
    """The plan's joins on column ``key`` in which one side is sent whole to every executor."""
    return re.findall(rf"BroadcastHashJoin \[[^\]]*\b{key}#.*", rows._jdf.queryExecution().executedPlan().toString())
