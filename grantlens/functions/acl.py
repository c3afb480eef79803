"""Parsing of ACL item text (``grantee=letters/grantor``) into typed rows.

Names are bare or double-quoted with ``""`` standing for one quote; quoted names
may hold ``=`` and ``/``.  An empty grantee means PUBLIC.  A ``*`` after a letter
marks the privilege grantable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.model import PUBLIC

# Privilege letters of ACL items and the privilege each one stands for.
PRIVILEGE_LETTERS = {
    "r": "SELECT", "a": "INSERT", "w": "UPDATE", "d": "DELETE", "D": "TRUNCATE",
    "x": "REFERENCES", "t": "TRIGGER", "X": "EXECUTE", "U": "USAGE", "C": "CREATE",
    "c": "CONNECT", "T": "TEMPORARY",
}

# What "all privileges" means per object class when an ACL is null (owner
# default) or the role is a superuser.
ALL_TABLE = ["INSERT", "SELECT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"]
ALL_SEQUENCE = ["SELECT", "UPDATE", "USAGE"]
ALL_FUNCTION = ["EXECUTE"]
ALL_SCHEMA = ["USAGE", "CREATE"]
ALL_DATABASE = ["CREATE", "TEMPORARY", "CONNECT"]
# Built-in defaults PUBLIC holds under a null ACL.
PUBLIC_DEFAULT_DATABASE = ["CONNECT", "TEMPORARY"]
PUBLIC_DEFAULT_FUNCTION = ["EXECUTE"]

_NAME = r'"(?:[^"]|"")*"|[^=/"]*'
_ITEM = rf"^({_NAME})=([^/]*)/({_NAME})$"


def _letter_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in PRIVILEGE_LETTERS.items() for x in kv])


def unquote(col: Column) -> Column:
    """Strip surrounding double quotes and undouble inner quotes."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    inner = F.regexp_replace(F.regexp_replace(col, r'^"|"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(col)


def parse_item(item: Column) -> Column:
    """Struct ``(grantee, grantor, letters, ok)`` of one ACL item string."""
    grantee = unquote(F.regexp_extract(item, _ITEM, 1))
    return F.struct(
        F.when(grantee == "", F.lit(PUBLIC)).otherwise(grantee).alias("grantee"),
        unquote(F.regexp_extract(item, _ITEM, 3)).alias("grantor"),
        F.regexp_extract(item, _ITEM, 2).alias("letters"),
        item.rlike(_ITEM).alias("ok"),
    )


def parse_items(acl: Column) -> Column:
    """Array of ``struct(grantee, letters, ok)``, one per item of an ACL.

    Reads as :func:`parse_item`, but matches each item once however often its parts are used.
    """
    parts = F.transform(acl, lambda item: F.struct(
        F.regexp_extract(item, _ITEM, 1).alias("grantee"), F.regexp_extract(item, _ITEM, 2).alias("letters"),
        item.rlike(_ITEM).alias("ok")))
    return F.transform(parts, lambda p: F.struct(
        F.when(p["grantee"].isin("", '""'), F.lit(PUBLIC)).otherwise(unquote(p["grantee"])).alias("grantee"),
        p["letters"].alias("letters"), p["ok"].alias("ok")))


def privilege_tokens(letters: Column) -> Column:
    """Array of ``struct(privilege, is_grantable)``, one per letter."""
    tokens = F.regexp_extract_all(letters, F.lit(r"[^*]\*?"), 0)
    lmap = _letter_map()
    return F.transform(tokens, lambda t: F.struct(
        F.coalesce(F.element_at(lmap, F.substring(t, 1, 1)), F.substring(t, 1, 1)).alias("privilege"),
        (F.length(t) == 2).alias("is_grantable"),
    ))


def explode_acl(df: DataFrame, acl_col: str = "acl", keep_item: bool = False) -> DataFrame:
    """One row per (ACL item, privilege): adds grantee, grantor, privilege, is_grantable.

    A null or empty ACL gives no rows; items that do not parse are dropped.
    """
    items = df.select("*", F.explode(acl_col).alias("_item")).drop(acl_col)
    parsed = items.withColumn("_p", parse_item(F.col("_item"))).filter("_p.ok")
    out = parsed.select(
        "*", F.col("_p.grantee").alias("grantee"), F.col("_p.grantor").alias("grantor"),
        F.explode(privilege_tokens(F.col("_p.letters"))).alias("_t"))
    out = out.withColumn("privilege", F.col("_t.privilege")).withColumn(
        "is_grantable", F.col("_t.is_grantable")).drop("_p", "_t")
    return out if keep_item else out.drop("_item")


def all_privileges(object_type: Column, kind: Column) -> Column:
    """Array of every privilege of an object class (sequences are kind ``S``)."""
    return (F.when(object_type == "database", F.array(*map(F.lit, ALL_DATABASE)))
            .when(object_type == "schema", F.array(*map(F.lit, ALL_SCHEMA)))
            .when(object_type == "function", F.array(*map(F.lit, ALL_FUNCTION)))
            .when(kind == "S", F.array(*map(F.lit, ALL_SEQUENCE)))
            .otherwise(F.array(*map(F.lit, ALL_TABLE))))


def public_defaults(object_type: Column) -> Column:
    """Array of privileges PUBLIC holds on an object whose ACL is null."""
    return (F.when(object_type == "database", F.array(*map(F.lit, PUBLIC_DEFAULT_DATABASE)))
            .when(object_type == "function", F.array(*map(F.lit, PUBLIC_DEFAULT_FUNCTION)))
            .otherwise(F.array().cast("array<string>")))
