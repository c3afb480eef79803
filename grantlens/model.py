"""Declared schemas and key columns of every input table.

Catalog exports carry ``cluster_id`` (and ``db_name`` for per-database objects);
OIDs repeat across clusters, so every catalog join carries those scope keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
STR_ARRAY = T.ArrayType(S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalog_roles": _schema(
        ("cluster_id", S), ("role_oid", L), ("role_name", S), ("conn_limit", I),
        ("can_login", B), ("is_super", B), ("inherit", B), ("create_db", B),
        ("create_role", B), ("replication", B), ("bypass_rls", B)),
    "catalog_members": _schema(
        ("cluster_id", S), ("member_oid", L), ("parent_oid", L), ("inherit_option", B)),
    "catalog_databases": _schema(
        ("cluster_id", S), ("db_name", S), ("owner_oid", L), ("is_template", B),
        ("allow_conn", B), ("acl", STR_ARRAY), ("extensions", STR_ARRAY)),
    "catalog_schemas": _schema(
        ("cluster_id", S), ("db_name", S), ("schema_oid", L), ("schema_name", S),
        ("owner_oid", L), ("acl", STR_ARRAY)),
    "catalog_relations": _schema(
        ("cluster_id", S), ("db_name", S), ("rel_oid", L), ("schema_oid", L),
        ("rel_name", S), ("rel_kind", S), ("owner_oid", L), ("acl", STR_ARRAY)),
    "catalog_functions": _schema(
        ("cluster_id", S), ("db_name", S), ("func_oid", L), ("schema_oid", L),
        ("func_name", S), ("identity_args", S), ("func_kind", S), ("owner_oid", L),
        ("acl", STR_ARRAY)),
    "catalog_default_acls": _schema(
        ("cluster_id", S), ("db_name", S), ("owner_oid", L), ("schema_oid", L),
        ("obj_kind", S), ("acl", STR_ARRAY)),
    "spec_files": _schema(("path", S), ("body", S), ("modified_ts", TS)),
    "tool_requests": _schema(
        ("request_id", L), ("requested_ts", TS), ("tool", S), ("host", S), ("port", S),
        ("user", S), ("password", S), ("database", S), ("roles", S), ("schemas", S),
        ("extensions", S), ("grants", S), ("search_path", S), ("environment", S),
        ("dry_run", B), ("rules_file", L)),
    "pass_files": _schema(("file_id", L), ("owner", S), ("body", S)),
    "activity_samples": _schema(
        ("cluster_id", S), ("sample_ts", TS), ("pid", L), ("collector_pid", L),
        ("datname", S), ("usename", S), ("application_name", S), ("client_addr", S),
        ("backend_start", TS), ("state_change", TS), ("state", S), ("backend_type", S),
        ("query", S), ("received_ts", TS)),
    "probe_log": _schema(
        ("run_id", S), ("cluster_id", S), ("worker_id", L), ("seq", L), ("ts", TS),
        ("kind", S), ("server_start_ts", TS), ("detail", S), ("received_ts", TS)),
    "catalog_exports": _schema(
        ("export_id", L), ("cluster_id", S), ("exported_ts", TS), ("received_ts", TS), ("body", S)),
    "session_history": _schema(("cluster_id", S), ("hour_ts", TS), ("usename", S), ("sessions", L)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", T.DoubleType()), ("c_mktsegment", S)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", T.DoubleType()), ("o_orderdate", T.TimestampNTZType()),
                      ("o_orderpriority", S)),
}

# Columns that identify one exported row; rows equal in them are copies.
KEYS: dict[str, list[str]] = {
    "catalog_roles": ["cluster_id", "role_oid"],
    "catalog_members": ["cluster_id", "member_oid", "parent_oid"],
    "catalog_databases": ["cluster_id", "db_name"],
    "catalog_schemas": ["cluster_id", "db_name", "schema_oid"],
    "catalog_relations": ["cluster_id", "db_name", "rel_oid"],
    "catalog_functions": ["cluster_id", "db_name", "func_oid"],
    "catalog_default_acls": ["cluster_id", "db_name", "obj_kind", "owner_oid", "schema_oid"],
    "activity_samples": ["cluster_id", "pid", "sample_ts"],
    "probe_log": ["run_id", "worker_id", "seq"],
}

CATALOG_TABLES = [
    "catalog_roles", "catalog_members", "catalog_databases", "catalog_schemas",
    "catalog_relations", "catalog_functions", "catalog_default_acls",
]

# Built-in roles with special meaning for privilege checks.
READ_ALL_ROLE = "pg_read_all_data"
WRITE_ALL_ROLE = "pg_write_all_data"
DATABASE_OWNER_ROLE = "pg_database_owner"
PUBLIC = "PUBLIC"
