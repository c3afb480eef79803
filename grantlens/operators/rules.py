"""Credential-rule files: lines of ``host:port:database:user:password`` with ``*`` wildcards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import strip_ws

FIELDS = ["host", "port", "database", "user"]


def rule_lines(pass_files: DataFrame) -> DataFrame:
    """One row per line piece of each file: file_id, line_no (from 1), line (trimmed), kind, fields.

    ``kind`` is blank, comment, malformed (fewer than five ':' fields) or rule;
    the fifth field keeps any further colons.
    """
    lines = pass_files.select("file_id", F.posexplode(F.split("body", "\n", -1)).alias("pos", "raw"))
    line = strip_ws(F.col("raw"))
    fields = F.split(line, ":", 5)
    kind = (F.when(line == "", "blank").when(line.startswith("#"), "comment")
            .when(F.size(fields) < 5, "malformed").otherwise("rule"))
    return lines.select("file_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), line.alias("line"),
                        kind.alias("kind"), fields.alias("fields"))


def credential_rule_lint(pass_files: DataFrame) -> DataFrame:
    """Per file: line pieces counted as blank, comment, malformed or rule; wildcard rules."""
    lines = rule_lines(pass_files)
    wildcard = F.exists(F.slice("fields", 1, 4), lambda f: f == "*")
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("kind") == k).alias(k if k != "comment" else "comments")
          for k in ("blank", "comment", "malformed", "rule")],
        F.count_if((F.col("kind") == "rule") & wildcard).alias("wildcard_rules"))
    out = pass_files.select("file_id").join(counts, "file_id", "left")
    cols = ["lines", "blank", "comments", "malformed", "rule", "wildcard_rules"]
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c if c != "rule" else "rules")
                                   for c in cols])


def rule_first_match(endpoints: DataFrame, pass_files: DataFrame) -> DataFrame:
    """First matching rule line per endpoint (request_id, file_id, host, port, database, user).

    A rule field matches when it is exactly ``*`` or byte-equal to the endpoint
    field.  Instead of pairing every endpoint with every line, each endpoint is
    expanded into the 16 patterns where each field is either its value or ``*``
    and equi-joined to the rules on (file_id, four fields); the smallest
    matching line number wins.  Endpoints without a match get null.
    """
    rules = rule_lines(pass_files).filter(F.col("kind") == "rule").select(
        "file_id", "line_no", *[F.get(F.col("fields"), i).alias(f) for i, f in enumerate(FIELDS)])
    masks = F.array(*[F.lit(m) for m in range(16)])
    probes = endpoints.select("request_id", "file_id", *FIELDS, F.explode(masks).alias("mask")).select(
        "request_id", "file_id",
        *[F.when((F.col("mask").bitwiseAND(1 << i)) != 0, F.col(f)).otherwise(F.lit("*")).alias(f)
          for i, f in enumerate(FIELDS)])
    hits = (probes.join(rules, ["file_id", *FIELDS], "inner")
            .groupBy("request_id").agg(F.min("line_no").alias("line_no")))
    return endpoints.select("request_id").join(hits, "request_id", "left").select(
        "request_id", F.col("line_no").cast("bigint").alias("line_no"))


def password_lookup_requests(requests: DataFrame) -> DataFrame:
    """Requests that carry no password and name a rule file, as match endpoints."""
    return requests.filter((F.col("password") == "") & F.col("rules_file").isNotNull()).select(
        "request_id", F.col("rules_file").alias("file_id"), "host", "port", "database", "user")
