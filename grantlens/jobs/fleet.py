"""Fleet-wide catalog jobs: scan report, inventories and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.model import CATALOG_TABLES
from grantlens.operators import fleet
from grantlens.session import materialize, new_folder
from grantlens.sources import catalog as catalog_source
from grantlens.sources import loads
from grantlens.sources.catalog import Catalog
from grantlens.sources.tables import check_schema, read_table


def catalog_scan(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Load all catalog exports; rows read and distinct rows kept per cluster and catalog table.

    The distinct rows are written to the catalog tables under ``out_base`` (a new shared folder by
    default), where they replace the clusters present.  A table without a declared column is refused.
    """
    for name in CATALOG_TABLES:
        check_schema(spark, base, name)
    # Copies are sought once; the tables, their clusters and the report all come from what is found.
    tables = {name: materialize(catalog_source.count_copies(read_table(spark, base, name)), "catalog-copies") for name in CATALOG_TABLES}
    loads.write_catalog(Catalog(*(rows.drop("copies") for rows in tables.values())), out_base or new_folder(spark, "catalog"))
    return catalog_source.scan_report(tables)


def catalog_load(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Load the dated exports into current tables under ``out_base`` (a new shared folder by default)."""
    return loads.load_exports(read_table(spark, base, "catalog_exports"), out_base or new_folder(spark, "catalog"))


def fleet_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Object and role counts of every cluster."""
    return fleet.fleet_inventory(Catalog.load(spark, base))


def extension_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Clusters and databases per installed extension name."""
    return fleet.extension_inventory(Catalog.load(spark, base))


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """Role OIDs referenced in the catalog that the roles export lacks."""
    return fleet.dangling_references(Catalog.load(spark, base))


def request_scope_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether every tool request's cluster, database and roles exist."""
    return fleet.request_scope_check(Catalog.load(spark, base), read_table(spark, base, "tool_requests"))
