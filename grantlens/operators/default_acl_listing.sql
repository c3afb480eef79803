-- The filtered schema's default ACL rows, unexploded, for all grantees.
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
names AS (SELECT DISTINCT cluster_id, db_name, schema_oid, schema_name FROM catalog_schemas)
SELECT DISTINCT s.request_id, s.db_name, o.role_name AS grantor, n.schema_name,
       CASE d.obj_kind WHEN 'r' THEN 'tables' WHEN 'S' THEN 'sequences' WHEN 'f' THEN 'functions' END AS object_type,
       d.obj_kind, d.acl
FROM scope s JOIN catalog_default_acls d ON d.cluster_id = s.cluster_id AND d.db_name = s.db_name
JOIN names n ON n.cluster_id = d.cluster_id AND n.db_name = d.db_name AND n.schema_oid = d.schema_oid
LEFT JOIN roles o ON o.cluster_id = d.cluster_id AND o.role_oid = d.owner_oid
WHERE s.schema_filter <> '' AND n.schema_name = s.schema_filter
