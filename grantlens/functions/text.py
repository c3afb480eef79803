"""String helpers expressed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the class \s is Unicode white space, the same set a
# Unicode-aware trim removes (tabs, CR/LF, NBSP, ideographic space, ...).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col, _EDGE_WS, "")


def norm_word(col: Column) -> Column:
    """Trim Unicode white space and lower-case (closed vocabularies)."""
    return F.lower(strip_ws(col))


def split_list(col: Column, trim=F.trim) -> Column:
    """Split a comma list, trim each item and drop blank items, keeping order."""
    return F.filter(F.transform(F.split(col, ",", -1), lambda x: trim(x)), lambda x: x != "")


def quote_ident(col: Column) -> Column:
    """Quote an identifier: wrap in double quotes, doubling inner quotes."""
    return F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))


def is_system_schema(name: Column) -> Column:
    """``information_schema`` or a name matching the SQL pattern ``pg_%``.

    The underscore is a one-character wildcard, so ``pgbouncer`` is a system
    schema name while ``pg`` is not.
    """
    return (name == "information_schema") | name.like("pg_%")


def cluster_of(host: Column, port: Column) -> Column:
    """Cluster key ``host:port`` from request fields (host lower-cased)."""
    return F.concat(F.lower(F.trim(host)), F.lit(":"), F.trim(port))
