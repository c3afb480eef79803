"""ACL rows, effective privileges and their provenance.

Privilege rules applied here:

* a role holds what an ACL grants to it, to PUBLIC, or to a principal it
  inherits (see :func:`grantlens.operators.roles.closure_oids`);
* a null ACL means the owner holds everything for the object class, and PUBLIC
  holds CONNECT and TEMPORARY on databases and EXECUTE on functions; a non-null
  ACL, even empty, is literal;
* superusers hold everything (not inherited);
* ``pg_read_all_data`` gives SELECT on relations and USAGE on schemas,
  ``pg_write_all_data`` INSERT, UPDATE, DELETE on relations and USAGE on schemas;
* the owner of a database counts as a member of ``pg_database_owner`` there.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.acl import all_privileges, explode_acl, parse_item, parse_items, privilege_tokens, public_defaults
from grantlens.functions.text import is_system_schema
from grantlens.model import DATABASE_OWNER_ROLE, PUBLIC, READ_ALL_ROLE, WRITE_ALL_ROLE
from grantlens.operators.roles import closure_oids, requested_roles
from grantlens.session import materialize, shuffled
from grantlens.operators.scope import audit_scope, target_objects, target_roles, target_schemas, validate_requests
from grantlens.sources.catalog import Catalog

OBJECT_TYPES = ("database", "schema", "relation", "function")
OBJECT_COLS = ["cluster_id", "db_name", "object_type", "object_oid"]


def object_acls(cat: Catalog, with_schema_names: bool = True) -> DataFrame:
    """Databases, schemas, relations and functions as one object table.

    Columns: cluster_id, db_name, object_type, object_oid (0 for databases),
    schema_oid, schema_name, kind, object_name, owner_oid, acl.  Without
    ``with_schema_names`` relations and functions carry a null schema_name and
    the join to the schemas table is skipped.
    """
    def named(df: DataFrame) -> DataFrame:
        if with_schema_names:
            names = cat.schemas.select("cluster_id", "db_name", "schema_oid", "schema_name")
            return df.join(names, ["cluster_id", "db_name", "schema_oid"], "left")
        return df.withColumn("schema_name", F.lit(None).cast("string"))

    dbs = cat.databases.select(
        "cluster_id", "db_name", F.lit("database").alias("object_type"),
        F.lit(0).cast("bigint").alias("object_oid"), F.lit(None).cast("bigint").alias("schema_oid"),
        F.lit(None).cast("string").alias("schema_name"), F.lit(None).cast("string").alias("kind"),
        F.col("db_name").alias("object_name"), "owner_oid", "acl")
    schemas = cat.schemas.select(
        "cluster_id", "db_name", F.lit("schema").alias("object_type"),
        F.col("schema_oid").alias("object_oid"), "schema_oid", "schema_name",
        F.lit(None).cast("string").alias("kind"), F.col("schema_name").alias("object_name"),
        "owner_oid", "acl")
    rels = named(cat.relations).select(
        "cluster_id", "db_name", F.lit("relation").alias("object_type"),
        F.col("rel_oid").alias("object_oid"), "schema_oid", "schema_name",
        F.col("rel_kind").alias("kind"), F.col("rel_name").alias("object_name"), "owner_oid", "acl")
    funcs = named(cat.functions).select(
        "cluster_id", "db_name", F.lit("function").alias("object_type"),
        F.col("func_oid").alias("object_oid"), "schema_oid", "schema_name",
        F.col("func_kind").alias("kind"), F.col("func_name").alias("object_name"), "owner_oid", "acl")
    return dbs.unionByName(schemas).unionByName(rels).unionByName(funcs)


def output_oid(df: DataFrame, col: str = "object_oid") -> DataFrame:
    """Databases have no OID in results: show null instead of the internal 0."""
    return df.withColumn(col, F.when(F.col("object_type") == "database", F.lit(None))
                         .otherwise(F.col(col)).cast("bigint"))


def acl_explode(cat: Catalog) -> DataFrame:
    """One row per (object, grantor, grantee, privilege) of every non-empty ACL."""
    rows = explode_acl(object_acls(cat).filter(F.col("acl").isNotNull())
                       .select(*OBJECT_COLS, "acl"))
    out = (rows.groupBy(*OBJECT_COLS, "grantor", "grantee", "privilege")
           .agg(F.bool_or("is_grantable").alias("is_grantable")))
    return output_oid(out).select(*OBJECT_COLS, "grantor", "grantee", "privilege", "is_grantable")


def privilege_grants(objects: DataFrame, roles: DataFrame) -> DataFrame:
    """Grants in force on ``objects`` (as from :func:`object_acls`), defaults filled in.

    Returns the object columns plus ``grantee`` and ``privilege``: the literal
    ACL items of non-null ACLs, and for null ACLs the owner's full set and the
    PUBLIC defaults.  Grantors are dropped; duplicates may remain.  Each object
    row is read once: its grants are built as one array and exploded.
    """
    keep = [c for c in objects.columns if c not in ("acl",)]
    owners = roles.select("cluster_id", F.col("role_oid").alias("owner_oid"), F.col("role_name").alias("_owner"))
    pair = "array<struct<grantee:string,privilege:string>>"

    def item_grants(p):
        return F.when(p["ok"], F.transform(privilege_tokens(p["letters"]), lambda t: F.struct(
            p["grantee"].alias("grantee"), t["privilege"].alias("privilege")))).otherwise(F.array().cast(pair))

    owner_all = F.when(F.col("_owner").isNotNull(), F.transform(
        all_privileges(F.col("object_type"), F.col("kind")),
        lambda x: F.struct(F.col("_owner").alias("grantee"), x.alias("privilege")))).otherwise(F.array().cast(pair))
    public = F.transform(public_defaults(F.col("object_type")),
                         lambda x: F.struct(F.lit(PUBLIC).alias("grantee"), x.alias("privilege")))
    entries = F.when(F.col("acl").isNotNull(), F.flatten(F.transform(parse_items(F.col("acl")), item_grants))).otherwise(
        F.concat(owner_all, public))
    with_owner = objects.join(owners, ["cluster_id", "owner_oid"], "left")
    return (with_owner.select(*keep, F.explode(entries).alias("_g"))
            .select(*keep, F.col("_g.grantee").alias("grantee"), F.col("_g.privilege").alias("privilege")))


def public_exposure(cat: Catalog) -> DataFrame:
    """Objects outside system schemas on which PUBLIC holds a privilege."""
    objects = object_acls(cat).filter(
        (F.col("object_type") == "database") | ~F.coalesce(is_system_schema(F.col("schema_name")), F.lit(False)))
    pub = privilege_grants(objects, cat.roles).filter(F.col("grantee") == PUBLIC)
    out = pub.select(*OBJECT_COLS, "object_name", "privilege").dropDuplicates(OBJECT_COLS + ["privilege"])
    return output_oid(out).select("cluster_id", "db_name", "object_type", "object_oid", "object_name", "privilege")


def acl_unknown_names(cat: Catalog) -> DataFrame:
    """ACL grantees and grantors that name no role of their cluster."""
    objs = object_acls(cat).select(
        "cluster_id", "db_name", "object_type",
        F.col("object_oid").cast("string").alias("object_key"), "acl")
    dacl = cat.default_acls.select(
        "cluster_id", "db_name", F.lit("default_acl").alias("object_type"),
        F.concat_ws("/", F.col("owner_oid").cast("string"), F.col("schema_oid").cast("string"),
                    F.col("obj_kind")).alias("object_key"), "acl")
    items = (objs.unionByName(dacl).select("cluster_id", "db_name", "object_type", "object_key",
                                            F.explode("acl").alias("item"))
             .withColumn("p", parse_item(F.col("item"))).filter("p.ok"))
    # parse_item shows an empty grantee as PUBLIC; PUBLIC is not a role name.
    raw_grantee = F.regexp_extract(F.col("item"), r'^("(?:[^"]|"")*"|[^=/"]*)=', 1)
    sides = items.select(
        "cluster_id", "db_name", "object_type", "object_key", "item",
        F.explode(F.array(
            F.struct(F.lit("grantee").alias("side"),
                     F.when(raw_grantee == "", F.lit(None)).otherwise(F.col("p.grantee")).alias("name")),
            F.struct(F.lit("grantor").alias("side"), F.col("p.grantor").alias("name")))).alias("s"))
    named = sides.select("cluster_id", "db_name", "object_type", "object_key", "item",
                         F.col("s.side").alias("side"), F.col("s.name").alias("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != ""))
    known = cat.roles.select("cluster_id", F.col("role_name").alias("name")).distinct()
    unknown = named.join(known, ["cluster_id", "name"], "left_anti")
    return (unknown.groupBy("cluster_id", "db_name", "object_type", "side", "name")
            .agg(F.count_distinct("object_key", "item").cast("bigint").alias("items")))


class Access:
    """Everything an audit needs to decide who holds what, per request.

    ``scope`` holds (request_id, cluster_id, db_name, schema_filter); ``roles``
    the existing requested roles per scoped database with the flags
    ``is_super``, ``reads_all`` and ``writes_all``; ``principals`` the names each
    such role inherits privileges from in that database (itself included).
    Roles, principals, objects and grants all grow with the fleet and its audits,
    so none of them is sent whole to the executors when they are joined.
    """

    def __init__(self, cat: Catalog, requests: DataFrame):
        self.requests = requests
        # Small (requests x databases) and read by every result: materialise once.
        self.scope = materialize(audit_scope(requests, cat.databases), "audit-scope")
        req_cluster = validate_requests(requests).select("request_id", "cluster_id")
        # From here on, only what the requests look at is read.
        self.cat = cat.restricted(req_cluster, self.scope)
        self.target_roles = target_roles(requests)
        self.requested = requested_roles(self.target_roles, req_cluster, self.cat.roles)
        self._grants: dict[str, DataFrame] = {}
        self._targets: dict[str, DataFrame] = {}

    @cached_property
    def _scoped(self) -> DataFrame:
        existing = self.requested.filter("role_exists").select(
            "request_id", "cluster_id", "role_name", "role_oid", "is_super")
        # Read three times (closure seeds, principals, role flags): materialise once.
        return materialize(self.scope.select("request_id", "cluster_id", "db_name").join(
            existing, ["request_id", "cluster_id"], "inner"), "scoped-roles")

    @cached_property
    def principals(self) -> DataFrame:
        """(request_id, cluster_id, db_name, role_name, principal), written once."""
        return shuffled(materialize(self._principals(self._scoped), "principals"))

    @cached_property
    def roles(self) -> DataFrame:
        """Existing requested roles per scoped database with their privilege flags."""
        flags = (self.principals.groupBy("request_id", "db_name", "role_name")
                 .agg(F.bool_or(F.col("principal") == READ_ALL_ROLE).alias("reads_all"),
                      F.bool_or(F.col("principal") == WRITE_ALL_ROLE).alias("writes_all")))
        return shuffled(self._scoped.join(flags, ["request_id", "db_name", "role_name"], "left").select(
            "request_id", "cluster_id", "db_name", "role_name", "role_oid", "is_super",
            F.coalesce("reads_all", F.lit(False)).alias("reads_all"),
            F.coalesce("writes_all", F.lit(False)).alias("writes_all")))

    def _principals(self, scoped: DataFrame) -> DataFrame:
        cat = self.cat
        pgdo = (cat.roles.filter(F.col("role_name") == DATABASE_OWNER_ROLE)
                .join(scoped.select("cluster_id").distinct(), "cluster_id", "left_semi")
                .select("cluster_id", "role_oid"))
        seeds = scoped.select("cluster_id", "role_oid").unionByName(pgdo)
        # Only the membership graphs of clusters with audited roles are walked (the
        # scoped table is small and written, so this semi-join is a broadcast).
        clusters = scoped.select("cluster_id").distinct()
        closure = closure_oids(cat.roles.join(clusters, "cluster_id", "left_semi"),
                               cat.members.join(clusters, "cluster_id", "left_semi"), seeds)
        base = scoped.select("request_id", "cluster_id", "db_name", "role_name", "role_oid").join(
            closure, ["cluster_id", "role_oid"], "inner")
        # The database owner is an implicit member of pg_database_owner; the
        # membership passes privileges when the owner inherits.
        owners = (cat.databases.select("cluster_id", "db_name", F.col("owner_oid").alias("principal_oid"))
                  .join(cat.roles.filter("inherit").select("cluster_id", F.col("role_oid").alias("principal_oid")),
                        ["cluster_id", "principal_oid"], "left_semi"))
        owner_hit = (base.join(owners, ["cluster_id", "db_name", "principal_oid"], "left_semi")
                     .select("request_id", "cluster_id", "db_name", "role_name", "role_oid").distinct())
        pgdo_closure = closure.join(pgdo, ["cluster_id", "role_oid"], "left_semi").select(
            "cluster_id", "principal_oid")
        extra = owner_hit.join(pgdo_closure, "cluster_id", "inner")
        names = cat.roles.select("cluster_id", F.col("role_oid").alias("principal_oid"),
                                 F.col("role_name").alias("principal"))
        return (base.unionByName(extra).join(names, ["cluster_id", "principal_oid"], "inner")
                .select("request_id", "cluster_id", "db_name", "role_name", "principal").distinct())

    def target_objects(self, object_type: str) -> DataFrame:
        """Base tables, sequences or functions in each request's target schemas.

        Read several times by a summary or matrix (totals, PUBLIC counts, each
        role's grants), so each type is materialised once, when it is asked for.
        """
        if object_type not in self._targets:
            ts = target_schemas(self.scope, self.cat.schemas)
            found = target_objects(ts, self.cat.relations, self.cat.functions).where(F.col("object_type") == object_type)
            self._targets[object_type] = materialize(found, "target-objects")
        return shuffled(self._targets[object_type])

    @cached_property
    def objects(self) -> DataFrame:
        """Objects of every scoped database (once per database, not per request)."""
        return object_acls(self.cat, with_schema_names=False)

    def grants(self, *object_types: str) -> DataFrame:
        """Distinct grants in force on the scoped databases' objects of these types, defaults filled in.

        Shared by every privilege result of an audit, so each type's are computed once and
        written to the checkpoint folder (the plans that use them stay small, a lost executor
        does not recompute ACL parsing, and joins see their size).  ACLs of other types are
        not parsed.
        """
        cols = ["cluster_id", "db_name", "object_type", "object_oid", "grantee", "privilege"]
        missing = [t for t in object_types if t not in self._grants]
        if missing:
            objects = self.objects.where(F.col("object_type").isin(missing))
            found = materialize(privilege_grants(objects, self.cat.roles).select(*cols).distinct(), "grants")
            self._grants |= {t: found.where(F.col("object_type") == t) for t in missing}
        return shuffled(reduce(DataFrame.unionByName, [self._grants[t] for t in object_types]))

    def scoped_objects(self) -> DataFrame:
        """Every object of every scoped database, per request; written once, as its holders are found in several branches."""
        return shuffled(materialize(self.scope.select("request_id", "cluster_id", "db_name").join(
            self.objects.drop("acl"), ["cluster_id", "db_name"], "inner"), "scoped-objects"))

    def holdings(self, objects: DataFrame, with_via: bool = True, superusers: bool = True,
                 object_types: tuple[str, ...] = OBJECT_TYPES) -> DataFrame:
        """(request_id, cluster_id, db_name, role_name, object_type, object_oid, privilege, via).

        ``objects`` has request_id, cluster_id, db_name, object_type, object_oid
        and kind.  ``via`` names the principal the privilege comes through: the
        role itself, another inherited role, PUBLIC, or one of the built-in data
        roles.  Superuser rows (via null) are added when ``superusers`` is set.
        ``object_types`` names the types that ``objects`` can hold.
        """
        key = ["request_id", "cluster_id", "db_name"]
        objs = objects.select(*key, "object_type", "object_oid", "kind")
        grants = objs.join(self.grants(*object_types),
                           ["cluster_id", "db_name", "object_type", "object_oid"], "inner")
        direct = (grants.filter(F.col("grantee") != PUBLIC)
                  .join(self.principals.withColumnRenamed("principal", "grantee"), key + ["grantee"], "inner")
                  .select(*key, "role_name", "object_type", "object_oid", "privilege",
                          F.col("grantee").alias("via")))
        roles = self.roles.select(*key, "role_name", "is_super", "reads_all", "writes_all")
        public = (grants.filter(F.col("grantee") == PUBLIC).join(roles, key, "inner")
                  .select(*key, "role_name", "object_type", "object_oid", "privilege",
                          F.lit(PUBLIC).alias("via")))
        rel_or_schema = objs.filter(F.col("object_type").isin("relation", "schema"))
        is_schema = F.col("object_type") == "schema"
        read_grants = F.array(F.struct(F.when(is_schema, "USAGE").otherwise("SELECT").alias("privilege"),
                                       F.lit(READ_ALL_ROLE).alias("via")))
        write_grants = F.transform(
            F.when(is_schema, F.array(F.lit("USAGE")))
            .otherwise(F.array(F.lit("INSERT"), F.lit("UPDATE"), F.lit("DELETE"))),
            lambda p: F.struct(p.alias("privilege"), F.lit(WRITE_ALL_ROLE).alias("via")))
        empty = F.array().cast("array<struct<privilege:string,via:string>>")
        builtin = (rel_or_schema.join(roles.filter(F.col("reads_all") | F.col("writes_all")), key, "inner")
                   .select(*key, "role_name", "object_type", "object_oid",
                           F.explode(F.concat(F.when(F.col("reads_all"), read_grants).otherwise(empty),
                                              F.when(F.col("writes_all"), write_grants).otherwise(empty)))
                           .alias("g"))
                   .select(*key, "role_name", "object_type", "object_oid",
                           F.col("g.privilege").alias("privilege"), F.col("g.via").alias("via")))
        out = direct.unionByName(public).unionByName(builtin)
        if superusers:
            sup = (objs.join(roles.filter("is_super"), key, "inner")
                   .select(*key, "role_name", "object_type", "object_oid",
                           F.explode(all_privileges(F.col("object_type"), F.col("kind"))).alias("privilege"),
                           F.lit(None).cast("string").alias("via")))
            out = out.unionByName(sup)
        if not with_via:
            out = out.drop("via")
        return out.distinct()

    def effective_privileges(self) -> DataFrame:
        held = self.holdings(self.scoped_objects(), with_via=False)
        return output_oid(held).select("request_id", "db_name", "role_name", "object_type", "object_oid",
                                       "privilege")

    def privilege_provenance(self) -> DataFrame:
        plain = self.roles.filter(~F.col("is_super")).select("request_id", "db_name", "role_name")
        held = self.holdings(self.scoped_objects(), with_via=True, superusers=False).join(
            plain, ["request_id", "db_name", "role_name"], "left_semi")
        return output_oid(held).select("request_id", "db_name", "role_name", "object_type", "object_oid",
                                       "privilege", "via")
