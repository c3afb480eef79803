-- Relations and functions each requested role owns outside system schemas.
WITH req AS (
  SELECT request_id, lower(trim(host)) || ':' || trim(port) AS cluster_id, database, schemas AS schema_filter, roles
  FROM tool_requests t
  WHERE tool = 'validate'
    AND EXISTS (SELECT 1 FROM (SELECT unnest(string_split(t.roles, ',')) AS r) WHERE trim(r) <> '')
),
visited AS (SELECT DISTINCT cluster_id, db_name FROM catalog_databases WHERE NOT is_template AND allow_conn),
scope AS (
  SELECT r.request_id, r.cluster_id, d.db_name, r.schema_filter
  FROM req r JOIN visited d ON d.cluster_id = r.cluster_id AND (trim(r.database) = '' OR d.db_name = r.database)
),
tr AS (
  SELECT DISTINCT request_id, cluster_id, trim(x) AS role_name
  FROM (SELECT request_id, cluster_id, unnest(string_split(roles, ',')) AS x FROM req) WHERE trim(x) <> ''
),
roles AS (SELECT DISTINCT cluster_id, role_oid, role_name FROM catalog_roles),
names AS (SELECT DISTINCT cluster_id, db_name, schema_oid, schema_name FROM catalog_schemas),
owned AS (
  SELECT DISTINCT r.cluster_id, r.db_name, n.schema_name, r.owner_oid,
         CASE r.rel_kind WHEN 'r' THEN 'table' WHEN 'v' THEN 'view' WHEN 'm' THEN 'materialized_view' WHEN 'f' THEN 'foreign_table' WHEN 'S' THEN 'sequence' ELSE 'other' END AS object_type,
         r.rel_oid AS object_oid, r.rel_name AS object_name
  FROM catalog_relations r JOIN names n ON n.cluster_id = r.cluster_id AND n.db_name = r.db_name AND n.schema_oid = r.schema_oid
  WHERE n.schema_name <> 'information_schema' AND n.schema_name NOT LIKE 'pg_%'
  UNION ALL
  SELECT DISTINCT f.cluster_id, f.db_name, n.schema_name, f.owner_oid, 'function', f.func_oid, f.func_name || '(' || f.identity_args || ')'
  FROM catalog_functions f JOIN names n ON n.cluster_id = f.cluster_id AND n.db_name = f.db_name AND n.schema_oid = f.schema_oid
  WHERE n.schema_name <> 'information_schema' AND n.schema_name NOT LIKE 'pg_%'
)
SELECT DISTINCT s.request_id, s.db_name, t.role_name, w.schema_name, w.object_type, w.object_oid, w.object_name
FROM scope s JOIN tr t ON t.request_id = s.request_id
JOIN roles o ON o.cluster_id = t.cluster_id AND o.role_name = t.role_name
JOIN owned w ON w.cluster_id = s.cluster_id AND w.db_name = s.db_name AND w.owner_oid = o.role_oid
