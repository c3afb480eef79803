"""Spec ingestion, reconciliation (dry-run change sets) and credential-rule jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import reconcile, rules, undeclared
from grantlens.operators import specs as spec_ops
from grantlens.session import materialize, new_folder
from grantlens.sources.catalog import Catalog
from grantlens.sources.specs import spec_scan as _spec_scan
from grantlens.sources.tables import read_table, table_path


def _scanned(spark: SparkSession, base: str) -> DataFrame:
    return _spec_scan(read_table(spark, base, "spec_files"))


def _valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid specs, written once: every phase of a change set reads them without decoding the files again."""
    return materialize(spec_ops.valid_specs(materialize(_scanned(spark, base), "specs")), "valid_specs")


def spec_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every spec file decoded as YAML or JSON by extension, without passwords."""
    return _scanned(spark, base)


def spec_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Spec defaults applied, one row per listed role."""
    return spec_ops.spec_normalize(_scanned(spark, base))


def spec_validate(spark: SparkSession, base: str) -> DataFrame:
    """Every rule each parsed spec breaks, in check order."""
    return spec_ops.spec_validate(_scanned(spark, base))


def spec_ingest(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Status of every spec file: valid, invalid with reason, or unreadable.

    The valid specs and the rejected files are written to the tables ``valid_specs`` and
    ``rejected_specs`` under ``out_base`` (a new shared folder by default).
    """
    out_base = out_base or new_folder(spark, "specs")
    scanned = materialize(_scanned(spark, base), "specs")
    spec_ops.write_ingested(scanned, table_path(out_base, "valid_specs"), table_path(out_base, "rejected_specs"))
    return spec_ops.spec_ingest(scanned)


def spec_from_flat(spark: SparkSession, base: str) -> DataFrame:
    """Create-tool requests parsed from their comma-list form."""
    return spec_ops.spec_from_flat(read_table(spark, base, "tool_requests"))


def flat_spec_validate(spark: SparkSession, base: str) -> DataFrame:
    """Rule failures of parsed create-tool requests."""
    return spec_ops.flat_spec_validate(read_table(spark, base, "tool_requests"))


def namespace_changes(spark: SparkSession, base: str) -> DataFrame:
    """Databases and schemas each valid spec finds existing or must create."""
    return reconcile.namespace_changes(_valid(spark, base), Catalog.load(spark, base))


def role_changes(spark: SparkSession, base: str) -> DataFrame:
    """Login roles to create and CONNECT grants to apply per valid spec."""
    return reconcile.role_changes(_valid(spark, base), Catalog.load(spark, base))


def extension_changes(spark: SparkSession, base: str) -> DataFrame:
    """Extensions each valid spec must create, and in which schema."""
    return reconcile.extension_changes(_valid(spark, base), Catalog.load(spark, base))


def grant_changes(spark: SparkSession, base: str) -> DataFrame:
    """Schema-level grants expanded from each valid spec's grant words."""
    return reconcile.grant_changes(_valid(spark, base))


def search_path_changes(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Quoted search path assigned to every role of each valid spec.

    Specs whose search path has no names are written to the table ``search_path_errors`` under
    ``out_base`` (a new shared folder by default).
    """
    specs = _valid(spark, base)
    reconcile.search_path_errors(specs).write.parquet(table_path(out_base or new_folder(spark, "specs"), "search_path_errors"))
    return reconcile.search_path_changes(specs)


def default_privilege_changes(spark: SparkSession, base: str) -> DataFrame:
    """Default privileges for future objects by role type."""
    return reconcile.default_privilege_changes(_valid(spark, base))


def object_grant_delta(spark: SparkSession, base: str) -> DataFrame:
    """Schema-wide grants resolved to existing objects, with what is already held."""
    return reconcile.object_grant_delta(_valid(spark, base), Catalog.load(spark, base))


def change_set(spark: SparkSession, base: str) -> DataFrame:
    """The whole fleet's ordered dry-run change set with statement text."""
    return reconcile.change_set(_valid(spark, base), Catalog.load(spark, base))


def spec_satisfied(spark: SparkSession, base: str) -> DataFrame:
    """Objects each valid spec would still create, and whether it is satisfied."""
    return reconcile.spec_satisfied(_valid(spark, base), Catalog.load(spark, base))


def readonly_write_grants(spark: SparkSession, base: str) -> DataFrame:
    """Read-only roles whose spec grants write words."""
    return reconcile.readonly_write_grants(_valid(spark, base))


def conflicting_role_specs(spark: SparkSession, base: str) -> DataFrame:
    """Role names described differently by several valid specs of one cluster."""
    return reconcile.conflicting_role_specs(_valid(spark, base))


def undeclared_grants(spark: SparkSession, base: str) -> DataFrame:
    """Direct privileges of spec-managed roles that no valid spec declares."""
    return undeclared.undeclared_grants(_valid(spark, base), Catalog.load(spark, base))


def role_limit_drift(spark: SparkSession, base: str) -> DataFrame:
    """Existing roles whose live limit or login flag differs from their spec."""
    return reconcile.role_limit_drift(_valid(spark, base), Catalog.load(spark, base))


def rule_first_match(spark: SparkSession, base: str) -> DataFrame:
    """First matching credential-rule line for each request without a password."""
    endpoints = rules.password_lookup_requests(read_table(spark, base, "tool_requests"))
    return rules.rule_first_match(endpoints, read_table(spark, base, "pass_files"))


def credential_rule_lint(spark: SparkSession, base: str) -> DataFrame:
    """Line profile of every credential-rule file."""
    return rules.credential_rule_lint(read_table(spark, base, "pass_files"))
