"""ACL parsing in users' own SQL, and options of the matrices, on made-up rows."""

from __future__ import annotations

from grantlens.functions.acl import explode_acl
from grantlens.functions.tables import register_acl_items


def test_acl_items_gives_the_rows_of_the_library(spark):
    rows = [(1, ['"a=b"=r*w/admin', "=r/admin", 'x=m/"we""ird"', "a/b=r/c", "a=/b", '"', None]), (2, None), (3, []), (4, ["a=r=w/b"])]
    table = spark.createDataFrame(rows, "id int, acl array<string>")
    table.createOrReplaceTempView("owned_things")
    register_acl_items(spark)
    found = spark.sql("SELECT id, i.* FROM owned_things, LATERAL acl_items(acl) AS i WHERE id > 0")
    expected = explode_acl(table).select("id", "grantee", "grantor", "privilege", "is_grantable")
    assert sorted(found.collect()) == sorted(expected.collect()) and expected.count() == 7
    assert "Python" not in found._jdf.queryExecution().toString()
