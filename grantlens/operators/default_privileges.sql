-- Default privileges for future objects granted to the requested roles.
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
dacl AS (SELECT DISTINCT * FROM catalog_default_acls),
items AS (SELECT cluster_id, db_name, owner_oid, schema_oid, obj_kind, unnest(acl) AS item FROM dacl WHERE acl IS NOT NULL),
parsed AS (
  SELECT cluster_id, db_name, owner_oid, schema_oid, obj_kind, item,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 1) AS g_raw, regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 2) AS letters,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 3) AS r_raw
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
tokens AS (
  SELECT cluster_id, db_name, owner_oid, schema_oid, obj_kind, item, CASE WHEN g_raw = '' THEN 'PUBLIC' ELSE CASE WHEN length(g_raw) >= 2 AND g_raw[1] = '"' AND g_raw[-1] = '"' THEN replace(g_raw[2:-2], '""', '"') ELSE g_raw END END AS grantee, CASE WHEN length(r_raw) >= 2 AND r_raw[1] = '"' AND r_raw[-1] = '"' THEN replace(r_raw[2:-2], '""', '"') ELSE r_raw END AS grantor,
         unnest(regexp_extract_all(letters, '[^*]\*?')) AS tok
  FROM parsed
),
exploded AS (SELECT cluster_id, db_name, owner_oid, schema_oid, obj_kind, item, grantee, grantor, CASE tok[1] WHEN 'r' THEN 'SELECT' WHEN 'a' THEN 'INSERT' WHEN 'w' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                     WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES' WHEN 't' THEN 'TRIGGER' WHEN 'X' THEN 'EXECUTE'
                     WHEN 'U' THEN 'USAGE' WHEN 'C' THEN 'CREATE' WHEN 'c' THEN 'CONNECT' WHEN 'T' THEN 'TEMPORARY'
                     ELSE tok[1] END AS privilege, length(tok) = 2 AS is_grantable FROM tokens)
SELECT s.request_id, s.db_name, o.role_name AS grantor,
       CASE WHEN e.schema_oid = 0 THEN '(all)' ELSE coalesce(n.schema_name, '(all)') END AS schema_name,
       CASE e.obj_kind WHEN 'r' THEN 'tables' WHEN 'S' THEN 'sequences' WHEN 'f' THEN 'functions' WHEN 'T' THEN 'types' WHEN 'n' THEN 'schemas' ELSE e.obj_kind END AS object_type,
       e.grantee, e.privilege, bool_or(e.is_grantable) AS is_grantable
FROM scope s JOIN exploded e ON e.cluster_id = s.cluster_id AND e.db_name = s.db_name
JOIN tr t ON t.request_id = s.request_id AND t.role_name = e.grantee
LEFT JOIN roles o ON o.cluster_id = e.cluster_id AND o.role_oid = e.owner_oid
LEFT JOIN names n ON n.cluster_id = e.cluster_id AND n.db_name = e.db_name AND n.schema_oid = e.schema_oid
WHERE s.schema_filter = '' OR (CASE WHEN e.schema_oid = 0 THEN '(all)' ELSE coalesce(n.schema_name, '(all)') END) = s.schema_filter
GROUP BY ALL
