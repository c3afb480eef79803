-- Table grants made directly to each requested role, schema filter applied.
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
rels AS (
  SELECT DISTINCT r.cluster_id, r.db_name, n.schema_name, r.rel_oid, r.rel_name, r.rel_kind, r.acl, o.role_name AS owner
  FROM catalog_relations r JOIN names n ON n.cluster_id = r.cluster_id AND n.db_name = r.db_name AND n.schema_oid = r.schema_oid
  LEFT JOIN roles o ON o.cluster_id = r.cluster_id AND o.role_oid = r.owner_oid
  WHERE r.rel_kind IN ('r', 'p', 'v', 'f')
),
items AS (SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, unnest(acl) AS item FROM rels WHERE acl IS NOT NULL),
parsed AS (
  SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, item,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 1) AS g_raw, regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 2) AS letters,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 3) AS r_raw
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
tokens AS (
  SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, item, CASE WHEN g_raw = '' THEN 'PUBLIC' ELSE CASE WHEN length(g_raw) >= 2 AND g_raw[1] = '"' AND g_raw[-1] = '"' THEN replace(g_raw[2:-2], '""', '"') ELSE g_raw END END AS grantee, CASE WHEN length(r_raw) >= 2 AND r_raw[1] = '"' AND r_raw[-1] = '"' THEN replace(r_raw[2:-2], '""', '"') ELSE r_raw END AS grantor,
         unnest(regexp_extract_all(letters, '[^*]\*?')) AS tok
  FROM parsed
),
exploded AS (SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, item, grantee, grantor, CASE tok[1] WHEN 'r' THEN 'SELECT' WHEN 'a' THEN 'INSERT' WHEN 'w' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                     WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES' WHEN 't' THEN 'TRIGGER' WHEN 'X' THEN 'EXECUTE'
                     WHEN 'U' THEN 'USAGE' WHEN 'C' THEN 'CREATE' WHEN 'c' THEN 'CONNECT' WHEN 'T' THEN 'TEMPORARY'
                     ELSE tok[1] END AS privilege, length(tok) = 2 AS is_grantable FROM tokens),
filled AS (
  SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, grantee, privilege, is_grantable FROM exploded
  UNION ALL SELECT cluster_id, db_name, schema_name, rel_oid, rel_name, owner,
         unnest(['INSERT', 'SELECT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER']), false
  FROM rels WHERE acl IS NULL AND owner IS NOT NULL
)
SELECT s.request_id, s.db_name, f.grantee, any_value(f.schema_name) AS schema_name, f.rel_oid AS table_oid,
       any_value(f.rel_name) AS table_name, f.privilege, CASE WHEN bool_or(f.is_grantable) THEN 'YES' ELSE 'NO' END AS is_grantable
FROM scope s JOIN filled f ON f.cluster_id = s.cluster_id AND f.db_name = s.db_name
JOIN tr t ON t.request_id = s.request_id AND t.role_name = f.grantee
WHERE s.schema_filter = '' OR f.schema_name = s.schema_filter
GROUP BY s.request_id, s.db_name, f.grantee, f.rel_oid, f.privilege
