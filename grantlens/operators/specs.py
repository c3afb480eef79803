"""Spec normalisation, validation and ingestion (file and flat request forms)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import norm_word, split_list, strip_ws

# Closed vocabularies of a spec.
ENVIRONMENTS = ["standalone", "qa", "prod"]
ROLE_TYPES = ["app", "ro", "dba"]
GRANT_WORDS = ["usage", "select", "insert", "update", "delete", "execute"]
DEFAULT_PORT = "5432"
DEFAULT_ENVIRONMENT = "standalone"
DEFAULT_ROLE_TYPE = "app"


def normalized_limit(role_type: Column, raw_limit: Column) -> Column:
    """A raw limit of 0 means unset: 10 for dba and ro roles, -1 (none) for app roles."""
    return (F.when((raw_limit == 0) & role_type.isin("dba", "ro"), F.lit(10))
            .when((raw_limit == 0) & (role_type == "app"), F.lit(-1))
            .otherwise(raw_limit))


def normalize_roles(roles: Column) -> Column:
    """Trimmed name, defaulted and lower-cased type, defaulted limit, password flag."""
    def one(r):
        rtype = F.when(r["type"] == "", F.lit(DEFAULT_ROLE_TYPE)).otherwise(norm_word(r["type"]))
        return F.struct(strip_ws(r["name"]).alias("role_name"), rtype.alias("role_type"),
                        normalized_limit(rtype, r["conn_limit"]).alias("conn_limit"),
                        r["has_password"].alias("has_password"))
    return F.transform(roles, one)


def normalize_specs(scanned: DataFrame) -> DataFrame:
    """Parsed specs with port, environment and roles defaulted (one row per spec)."""
    return _defaulted(scanned.filter("parse_ok"))


def _defaulted(scanned: DataFrame, *keep: str) -> DataFrame:
    return scanned.select(
        "spec_id", *keep, "host", F.when(F.col("port") == "", F.lit(DEFAULT_PORT)).otherwise(F.col("port")).alias("port"),
        "user", "database", "schemas", normalize_roles(F.col("roles")).alias("roles"), "extensions", "grants",
        "search_path",
        F.when(F.col("environment") == "", F.lit(DEFAULT_ENVIRONMENT))
        .otherwise(norm_word(F.col("environment"))).alias("environment"),
        "dry_run")


def spec_normalize(scanned: DataFrame) -> DataFrame:
    """One row per (spec_id, role_ordinal) with the normalized role and spec defaults."""
    specs = normalize_specs(scanned)
    return specs.select("spec_id", "port", "environment", F.posexplode("roles").alias("role_ordinal", "r")).select(
        "spec_id", F.col("role_ordinal").cast("int").alias("role_ordinal"), "port", "environment",
        F.col("r.role_name").alias("role_name"), F.col("r.role_type").alias("role_type"),
        F.col("r.conn_limit").alias("conn_limit"))


def _check(rule: str, failed: Column, subject: Column | None = None) -> Column:
    return F.struct(F.lit(rule).alias("rule"),
                    (subject if subject is not None else F.lit(None).cast("string")).alias("subject"),
                    failed.alias("failed"))


def broken_rules() -> Column:
    """Array of ``struct(rule, subject, failed)`` for every rule a normalized spec breaks, in check order.

    Needs host, user, database, environment (normalized), roles (role_name, role_type,
    has_password) and grants.  Order: host, user, database, environment; then per role its
    name, password and type; then each non-blank grant that is not a known word.
    """
    def role_checks(r):
        rtype = F.when(r["role_type"] == "", F.lit(DEFAULT_ROLE_TYPE)).otherwise(r["role_type"])
        return F.array(
            _check("role_name_empty", r["role_name"] == "", r["role_name"]),
            _check("role_password_empty", ~r["has_password"], r["role_name"]),
            _check("role_type_invalid", ~rtype.isin(*ROLE_TYPES), r["role_name"]))

    def grant_check(g):
        word = norm_word(g)
        return _check("grant_invalid", (word != "") & ~word.isin(*GRANT_WORDS), g)

    head = F.array(
        _check("host_required", strip_ws(F.col("host")) == ""),
        _check("user_required", strip_ws(F.col("user")) == ""),
        _check("database_required", strip_ws(F.col("database")) == ""),
        _check("environment_invalid", ~F.col("environment").isin(*ENVIRONMENTS)))
    checks = F.concat(head, F.flatten(F.transform("roles", role_checks)), F.transform("grants", grant_check))
    return F.filter(checks, lambda c: c["failed"])


def failures(specs: DataFrame, id_col: str) -> DataFrame:
    """Every rule a normalized spec breaks, in check order, first failure marked (see :func:`broken_rules`)."""
    return specs.select(id_col, F.posexplode(broken_rules()).alias("pos", "c")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("ordinal"), F.col("c.rule").alias("rule"),
        F.col("c.subject").alias("subject"), (F.col("pos") == 0).alias("is_first"))


def spec_validate(scanned: DataFrame) -> DataFrame:
    """Failures of every parsed spec file."""
    return failures(normalize_specs(scanned), "spec_id")


def spec_cluster(host: Column, port: Column) -> Column:
    """Cluster key of a spec: lower-cased trimmed host and the normalized port."""
    return F.concat(F.lower(strip_ws(host)), F.lit(":"), port)


def judge_specs(scanned: DataFrame, *keep: str) -> DataFrame:
    """Every scanned file as a normalized spec with ``status, reason, cluster_id``; ``keep`` names further columns.

    Each row is judged alone, without a join, so the same code serves tables and streams
    and decodes every file once.
    """
    specs = _defaulted(scanned, "parse_ok", *keep).withColumn("first_rule", F.get(broken_rules(), F.lit(0))["rule"])
    state = (F.when(~F.col("parse_ok"), F.lit("parse_error"))
             .when(F.col("first_rule").isNotNull(), F.lit("invalid")).otherwise(F.lit("valid")))
    return specs.withColumns({
        "status": state, "reason": F.when(~F.col("parse_ok"), F.lit("unreadable")).otherwise(F.col("first_rule")),
        "cluster_id": F.when(state == "valid", spec_cluster(F.col("host"), F.col("port")))}).drop("parse_ok", "first_rule")


def spec_ingest(scanned: DataFrame) -> DataFrame:
    """Status of every spec file: valid, invalid (with the first rule broken) or parse_error."""
    return judge_specs(scanned).select("spec_id", "status", "reason", "cluster_id")


def valid_specs(scanned: DataFrame, *keep: str) -> DataFrame:
    """Valid normalized specs with their cluster key: the input of reconciliation; ``keep`` names further columns."""
    return judge_specs(scanned, *keep).where("status = 'valid'").drop("status", "reason")


def rejected_specs(scanned: DataFrame) -> DataFrame:
    """Files that are no valid spec, with the reason."""
    return spec_ingest(scanned).where("status <> 'valid'").drop("cluster_id")


def write_ingested(scanned: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Write valid normalized specs and rejected files with their reason.

    Passwords never reach either table: decoding keeps only a has_password flag.
    """
    valid_specs(scanned).write.mode("overwrite").parquet(valid_path)
    rejected_specs(scanned).write.mode("overwrite").parquet(rejected_path)


def spec_from_flat(requests: DataFrame) -> DataFrame:
    """Create-tool requests turned into nested specs; malformed role items reject the request."""
    req = requests.filter(F.col("tool") == "create")
    items = split_list(F.col("roles"), strip_ws)

    def parse(item):
        parts = F.split(item, ":", -1)
        rtype = F.when(F.size(parts) >= 3, norm_word(F.get(parts, 2))).otherwise(F.lit(DEFAULT_ROLE_TYPE))
        pw = strip_ws(F.get(parts, 1))
        return F.struct(strip_ws(F.get(parts, 0)).alias("name"), rtype.alias("type"),
                        F.when(rtype == "app", F.lit(-1)).otherwise(F.lit(10)).alias("conn_limit"),
                        (pw != "").alias("has_password"),
                        ((F.size(parts) >= 2) & rtype.isin(*ROLE_TYPES)).alias("ok"))

    parsed = req.select("*", F.transform(items, lambda i: F.when(F.size(F.split(i, ":", -1)) >= 2, parse(i))
                                         .otherwise(F.struct(F.lit(None).cast("string").alias("name"),
                                                             F.lit(None).cast("string").alias("type"),
                                                             F.lit(None).cast("int").alias("conn_limit"),
                                                             F.lit(None).cast("boolean").alias("has_password"),
                                                             F.lit(False).alias("ok")))).alias("_roles"))
    ok = F.forall("_roles", lambda r: r["ok"])
    role_out = F.transform("_roles", lambda r: F.struct(r["name"].alias("name"), r["type"].alias("type"),
                                                        r["conn_limit"].alias("conn_limit"),
                                                        r["has_password"].alias("has_password")))
    cols = {
        "host": F.col("host"), "port": F.col("port"), "user": F.col("user"), "database": F.col("database"),
        "schemas": split_list(F.col("schemas"), strip_ws), "roles": role_out,
        "extensions": split_list(F.col("extensions"), strip_ws), "grants": split_list(F.col("grants"), strip_ws),
        "search_path": F.col("search_path"), "environment": norm_word(F.col("environment")),
        "dry_run": F.col("dry_run"),
    }
    return parsed.select("request_id", ok.alias("parse_ok"),
                         *[F.when(ok, c).alias(n) for n, c in cols.items()])


def flat_spec_validate(requests: DataFrame) -> DataFrame:
    """Failures of parsed flat create requests, with the spec-file rules and order."""
    flat = spec_from_flat(requests).filter("parse_ok")
    specs = flat.select(
        "request_id", "host", "user", "database", "grants",
        F.when(F.col("environment") == "", F.lit(DEFAULT_ENVIRONMENT)).otherwise(F.col("environment"))
        .alias("environment"),
        F.transform("roles", lambda r: F.struct(r["name"].alias("role_name"), r["type"].alias("role_type"),
                                                r["has_password"].alias("has_password"))).alias("roles"))
    return failures(specs, "request_id")
