"""Table functions for SQL that users write themselves, such as the queries of a watch."""

from __future__ import annotations

from pyspark.sql import SparkSession

from grantlens.functions.acl import PRIVILEGE_LETTERS
from grantlens.model import PUBLIC

_NAME = r'"(?:[^"]|"")*"|[^=/"]*'
_ITEM = rf"^({_NAME})=([^/]*)/({_NAME})$"


def _unquoted(part: int) -> str:
    name = f"regexp_extract(item, r'{_ITEM}', {part})"
    return f"""CASE WHEN {name} LIKE '"%' THEN replace(substring({name}, 2, length({name}) - 2), '""', '"') ELSE {name} END"""


def register_acl_items(spark: SparkSession) -> None:
    """Make ``acl_items(acl)`` known to the session's SQL: ``grantee, grantor, privilege, is_grantable``, one row per privilege.

    For use with ``LATERAL``: ``SELECT ... FROM catalog_relations, LATERAL acl_items(acl)``.  It gives the rows
    of :func:`grantlens.functions.acl.explode_acl`; Spark inlines it into the query that calls it.
    """
    names = ", ".join(f"'{letter}', '{privilege}'" for letter, privilege in PRIVILEGE_LETTERS.items())
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION acl_items(acl ARRAY<STRING>)
        RETURNS TABLE (grantee STRING, grantor STRING, privilege STRING, is_grantable BOOLEAN)
        RETURN
          SELECT coalesce(nullif(grantee, ''), '{PUBLIC}'), grantor,
                 coalesce(map({names})[substring(letter, 1, 1)], substring(letter, 1, 1)), length(letter) = 2
          FROM (SELECT {_unquoted(1)} AS grantee, {_unquoted(3)} AS grantor,
                       explode(regexp_extract_all(regexp_extract(item, r'{_ITEM}', 2), r'[^*]\\*?', 0)) AS letter
                FROM (SELECT explode(acl_items.acl) AS item) WHERE item RLIKE r'{_ITEM}')""")
