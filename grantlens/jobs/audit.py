"""Access-audit jobs over the fleet's catalog exports and audit requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import access_changes as access_history
from grantlens.operators import matrices, reach, readonly, roles, scope, sections
from grantlens.operators.privileges import Access, acl_explode as _acl_explode
from grantlens.operators.privileges import acl_unknown_names as _acl_unknown_names
from grantlens.operators.privileges import public_exposure as _public_exposure
from grantlens.plans import audit_report as report
from grantlens.session import new_folder
from grantlens.sources.catalog import Catalog
from grantlens.sources.loads import read_exports
from grantlens.sources.tables import read_table, table_path


def _access(spark: SparkSession, base: str) -> Access:
    return Access(Catalog.load(spark, base), read_table(spark, base, "tool_requests"))


def database_list(spark: SparkSession, base: str) -> DataFrame:
    """Databases an audit visits per cluster: not templates, accepting connections."""
    return scope.database_list(Catalog.load(spark, base).databases)


def audit_scope(spark: SparkSession, base: str) -> DataFrame:
    """Each audit request resolved to its cluster and covered databases."""
    return _access(spark, base).scope.select("request_id", "cluster_id", "db_name", "schema_filter")


def target_roles(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Distinct role names of each audit request.

    Requests that name no role are written to the table ``role_list_errors`` under ``out_base``
    (a new shared folder by default).
    """
    requests = read_table(spark, base, "tool_requests")
    scope.role_list_errors(requests).write.parquet(table_path(out_base or new_folder(spark, "requests"), "role_list_errors"))
    return scope.target_roles(requests)


def target_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Schemas each audit request inspects in each of its databases."""
    a = _access(spark, base)
    return scope.target_schemas(a.scope, a.cat.schemas).select(
        "request_id", "db_name", "schema_oid", "schema_name")


def target_objects(spark: SparkSession, base: str) -> DataFrame:
    """Base tables, sequences and functions inside each request's target schemas."""
    a = _access(spark, base)
    ts = scope.target_schemas(a.scope, a.cat.schemas)
    return scope.target_objects(ts, a.cat.relations, a.cat.functions).select(
        "request_id", "db_name", "object_type", "object_oid", "schema_name", "object_name", "identity_args")


def acl_explode(spark: SparkSession, base: str) -> DataFrame:
    """Every ACL item of the fleet as one row per grantee privilege."""
    return _acl_explode(Catalog.load(spark, base))


def role_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Catalog attributes of the roles each audit request names."""
    return roles.role_lookup(_access(spark, base).requested)


def role_overview(spark: SparkSession, base: str) -> DataFrame:
    """Report section 1: existence and attributes of every requested role."""
    return roles.role_overview(_access(spark, base).requested)


def role_memberships(spark: SparkSession, base: str) -> DataFrame:
    """Report section 2: the direct parents of every requested role."""
    a = _access(spark, base)
    return roles.role_memberships(a.requested, a.cat.roles, a.cat.members)


def role_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every role's inherited principals, itself included, fleet-wide."""
    cat = Catalog.load(spark, base)
    return roles.role_closure(cat.roles, cat.members)


def membership_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Roles that are members of themselves through a chain of memberships."""
    cat = Catalog.load(spark, base)
    return roles.membership_cycles(cat.roles, cat.members)


def privileged_roles(spark: SparkSession, base: str) -> DataFrame:
    """Superusers and roles that inherit the read-all or write-all data roles."""
    cat = Catalog.load(spark, base)
    return roles.privileged_roles(cat.roles, cat.members)


def effective_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Every privilege each requested role holds in each audited database."""
    return _access(spark, base).effective_privileges()


def privilege_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Through which principal each non-superuser privilege is held."""
    return _access(spark, base).privilege_provenance()


def public_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Objects outside system schemas on which PUBLIC holds a privilege."""
    return _public_exposure(Catalog.load(spark, base))


def acl_unknown_names(spark: SparkSession, base: str) -> DataFrame:
    """ACL grantees and grantors that name no role of their cluster."""
    return _acl_unknown_names(Catalog.load(spark, base))


def schema_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Role × target schema matrix of USAGE and CREATE."""
    return matrices.schema_privileges(_access(spark, base))


def table_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Role × base table matrix of the seven table privileges."""
    return matrices.table_privileges(_access(spark, base))


def sequence_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Role × sequence matrix of SELECT, USAGE and UPDATE."""
    return matrices.sequence_privileges(_access(spark, base))


def function_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Role × function matrix of EXECUTE, overloads separately."""
    return matrices.function_privileges(_access(spark, base))


def database_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Report section 3: CONNECT, CREATE and TEMPORARY per role and database."""
    return matrices.database_privileges(_access(spark, base))


def table_privilege_summary(spark: SparkSession, base: str) -> DataFrame:
    """Report section 5: per role and schema, tables and how many carry each privilege."""
    return matrices.table_privilege_summary(_access(spark, base))


def sequence_privilege_summary(spark: SparkSession, base: str) -> DataFrame:
    """Report section 6: per role and schema, sequences and their privilege counts."""
    return matrices.sequence_privilege_summary(_access(spark, base))


def function_privilege_summary(spark: SparkSession, base: str) -> DataFrame:
    """Report section 7: per role and schema, functions and how many it may execute."""
    return matrices.function_privilege_summary(_access(spark, base))


def default_privileges(spark: SparkSession, base: str) -> DataFrame:
    """Report section 8: default privileges for future objects granted to requested roles."""
    return sections.default_privileges(_access(spark, base))


def default_acl_listing(spark: SparkSession, base: str) -> DataFrame:
    """The filtered schema's default ACL rows, unexploded, for all grantees."""
    return sections.default_acl_listing(_access(spark, base))


def explicit_table_grants(spark: SparkSession, base: str) -> DataFrame:
    """Table grants made directly to each requested role."""
    return sections.explicit_table_grants(_access(spark, base))


def object_grants(spark: SparkSession, base: str) -> DataFrame:
    """Report section 10: direct grants on tables, sequences and functions."""
    return sections.object_grants(_access(spark, base))


def owned_object_counts(spark: SparkSession, base: str) -> DataFrame:
    """Report section 9: objects each requested role owns per database."""
    return sections.owned_object_counts(_access(spark, base))


def owned_object_details(spark: SparkSession, base: str) -> DataFrame:
    """Report section 11: every owned relation and function outside system schemas."""
    return sections.owned_object_details(_access(spark, base))


def schema_census(spark: SparkSession, base: str) -> DataFrame:
    """Object counts of every target schema, empty ones included, with a label."""
    return sections.schema_census(_access(spark, base))


def audit_report(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """All eleven audit sections as numbered report lines per request and database.

    The report is written to ``out_path`` (a new shared folder by default) and read from there.
    """
    out_path = out_path or new_folder(spark, "audit-report")
    report.write_audit_report(report.audit_report(_access(spark, base)), out_path)
    return spark.read.parquet(out_path).select("request_id", "db_name", "section_no", "section", "line_no", "line")


def table_reach(spark: SparkSession, base: str) -> DataFrame:
    """Login roles that can really read, and that can change, every table of the fleet."""
    return reach.table_reach(Catalog.load(spark, base))


def access_changes(spark: SparkSession, base: str) -> DataFrame:
    """Table privileges that login roles gained or lost between their cluster's dated exports."""
    return access_history.access_changes(read_exports(read_table(spark, base, "catalog_exports")))


def readonly_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each audited role can read everything in its target schemas and change nothing."""
    return readonly.readonly_check(_access(spark, base))
