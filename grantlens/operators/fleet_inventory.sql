-- Per cluster: non-template databases, non-system schemas and their objects, roles and login roles.
WITH roles AS (SELECT DISTINCT * FROM catalog_roles),
dbs AS (SELECT DISTINCT cluster_id, db_name FROM catalog_databases WHERE NOT is_template),
sch AS (
  SELECT DISTINCT s.cluster_id, s.db_name, s.schema_oid FROM catalog_schemas s
  JOIN dbs d ON d.cluster_id = s.cluster_id AND d.db_name = s.db_name
  WHERE s.schema_name <> 'information_schema' AND s.schema_name NOT LIKE 'pg_%'
), rel AS (
  SELECT DISTINCT r.cluster_id, r.db_name, r.rel_oid, r.rel_kind FROM catalog_relations r
  JOIN sch USING (cluster_id, db_name, schema_oid)
), fn AS (
  SELECT DISTINCT f.cluster_id, f.db_name, f.func_oid FROM catalog_functions f JOIN sch USING (cluster_id, db_name, schema_oid)
)
SELECT c.cluster_id,
  (SELECT count(*) FROM dbs WHERE dbs.cluster_id = c.cluster_id)::BIGINT AS databases,
  (SELECT count(*) FROM sch WHERE sch.cluster_id = c.cluster_id)::BIGINT AS schemas,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = c.cluster_id AND rel_kind IN ('r', 'p'))::BIGINT AS tables,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = c.cluster_id AND rel_kind = 'S')::BIGINT AS sequences,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = c.cluster_id AND rel_kind IN ('v', 'm'))::BIGINT AS views,
  (SELECT count(*) FROM fn WHERE fn.cluster_id = c.cluster_id)::BIGINT AS functions,
  (SELECT count(DISTINCT role_oid) FROM roles r WHERE r.cluster_id = c.cluster_id)::BIGINT AS roles,
  (SELECT count(DISTINCT role_oid) FROM roles r WHERE r.cluster_id = c.cluster_id AND r.can_login)::BIGINT AS login_roles
FROM (SELECT DISTINCT cluster_id FROM catalog_roles) c
