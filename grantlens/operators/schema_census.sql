-- Object counts of every target schema, empty schemas included, with a label.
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
ts AS (
  SELECT DISTINCT s.request_id, s.cluster_id, s.db_name, c.schema_oid, c.schema_name
  FROM scope s JOIN catalog_schemas c ON c.cluster_id = s.cluster_id AND c.db_name = s.db_name
  WHERE c.schema_name <> 'information_schema' AND c.schema_name NOT LIKE 'pg_%' AND (s.schema_filter = '' OR c.schema_name = s.schema_filter)
), rel AS (SELECT DISTINCT cluster_id, db_name, schema_oid, rel_oid, rel_kind FROM catalog_relations),
fn AS (SELECT DISTINCT cluster_id, db_name, schema_oid, func_oid FROM catalog_functions),
c AS (
  SELECT ts.request_id, ts.db_name, ts.schema_name,
    (SELECT count(*) FROM rel WHERE rel.cluster_id = ts.cluster_id AND rel.db_name = ts.db_name AND rel.schema_oid = ts.schema_oid AND rel_kind IN ('r', 'p'))::BIGINT AS tables_found,
    (SELECT count(*) FROM rel WHERE rel.cluster_id = ts.cluster_id AND rel.db_name = ts.db_name AND rel.schema_oid = ts.schema_oid AND rel_kind = 'S')::BIGINT AS sequences_found,
    (SELECT count(*) FROM fn WHERE fn.cluster_id = ts.cluster_id AND fn.db_name = ts.db_name AND fn.schema_oid = ts.schema_oid)::BIGINT AS functions_found
  FROM ts
)
SELECT *, CASE WHEN tables_found + sequences_found + functions_found = 0
  THEN 'No objects found in schema (object-level checks may be empty)' ELSE 'Objects found; review role privilege rows above' END AS interpretation
FROM c
