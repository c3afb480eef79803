-- Tables (kind r), sequences, views and functions each requested role owns per audited database.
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
rel AS (SELECT DISTINCT cluster_id, db_name, rel_oid, rel_kind, owner_oid FROM catalog_relations),
fn AS (SELECT DISTINCT cluster_id, db_name, func_oid, owner_oid FROM catalog_functions)
SELECT s.request_id, s.db_name, t.role_name,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = s.cluster_id AND rel.db_name = s.db_name AND rel.owner_oid = o.role_oid AND rel_kind = 'r')::BIGINT AS owned_tables,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = s.cluster_id AND rel.db_name = s.db_name AND rel.owner_oid = o.role_oid AND rel_kind = 'S')::BIGINT AS owned_sequences,
  (SELECT count(*) FROM rel WHERE rel.cluster_id = s.cluster_id AND rel.db_name = s.db_name AND rel.owner_oid = o.role_oid AND rel_kind = 'v')::BIGINT AS owned_views,
  (SELECT count(*) FROM fn WHERE fn.cluster_id = s.cluster_id AND fn.db_name = s.db_name AND fn.owner_oid = o.role_oid)::BIGINT AS owned_functions
FROM scope s JOIN tr t ON t.request_id = s.request_id
LEFT JOIN roles o ON o.cluster_id = t.cluster_id AND o.role_name = t.role_name
