"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from grantlens.jobs import apps, audit, fleet, monitor, specs
from grantlens.operators import reference_sql
from tests.oracle import diff

JOBS = {name: getattr(mod, name) for mod in (apps, audit, fleet, monitor, specs) for name in dir(mod)
        if not name.startswith("_") and callable(getattr(mod, name))
        and getattr(getattr(mod, name), "__module__", "") == mod.__name__}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_mid, name):
    assert name in JOBS, f"reference SQL {name}.sql has no job"
    report = diff(JOBS[name](spark, sf_mid), sf_mid, SQL[name])
    assert report == "", report


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The copy with nulls, repeated rows and repeated keys."""
    report = diff(JOBS[name](spark, odd_dir), odd_dir, SQL[name])
    assert report == "", report
