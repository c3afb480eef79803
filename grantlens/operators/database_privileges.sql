-- CONNECT, CREATE and TEMPORARY of each existing requested role per audited database.
WITH RECURSIVE
roles AS (SELECT DISTINCT cluster_id, role_oid, role_name, inherit, is_super FROM catalog_roles),
edges AS (
  SELECT DISTINCT e.cluster_id, e.member_oid AS src, e.parent_oid AS dst
  FROM catalog_members e JOIN roles m ON m.cluster_id = e.cluster_id AND m.role_oid = e.member_oid
  JOIN roles p ON p.cluster_id = e.cluster_id AND p.role_oid = e.parent_oid
  WHERE coalesce(e.inherit_option, m.inherit)
),
reach(cluster_id, root, node) AS (
  SELECT cluster_id, role_oid, role_oid FROM roles
  UNION
  SELECT r.cluster_id, r.root, e.dst FROM reach r JOIN edges e ON e.cluster_id = r.cluster_id AND e.src = r.node
),
req AS (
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
rr AS (
  SELECT DISTINCT s.request_id, s.cluster_id, s.db_name, t.role_name, c.role_oid, c.is_super
  FROM scope s JOIN tr t ON t.request_id = s.request_id
  JOIN roles c ON c.cluster_id = t.cluster_id AND c.role_name = t.role_name
),
princ AS (
  SELECT rr.request_id, rr.cluster_id, rr.db_name, rr.role_name, p.role_name AS principal
  FROM rr JOIN reach r ON r.cluster_id = rr.cluster_id AND r.root = rr.role_oid
  JOIN roles p ON p.cluster_id = r.cluster_id AND p.role_oid = r.node
  UNION
  SELECT rr.request_id, rr.cluster_id, rr.db_name, rr.role_name, p.role_name
  FROM rr JOIN reach r ON r.cluster_id = rr.cluster_id AND r.root = rr.role_oid
  JOIN (SELECT DISTINCT cluster_id, db_name, owner_oid FROM catalog_databases) d
    ON d.cluster_id = rr.cluster_id AND d.db_name = rr.db_name AND d.owner_oid = r.node
  JOIN roles o ON o.cluster_id = d.cluster_id AND o.role_oid = d.owner_oid AND o.inherit
  JOIN roles g ON g.cluster_id = rr.cluster_id AND g.role_name = 'pg_database_owner'
  JOIN reach r2 ON r2.cluster_id = g.cluster_id AND r2.root = g.role_oid
  JOIN roles p ON p.cluster_id = r2.cluster_id AND p.role_oid = r2.node
),
flags AS (
  SELECT rr.request_id, rr.db_name, rr.role_name, rr.cluster_id, rr.is_super,
         coalesce(bool_or(p.principal = 'pg_read_all_data'), false) AS reads_all,
         coalesce(bool_or(p.principal = 'pg_write_all_data'), false) AS writes_all
  FROM rr LEFT JOIN princ p ON p.request_id = rr.request_id AND p.db_name = rr.db_name AND p.role_name = rr.role_name
  GROUP BY ALL
),
objs AS (
  SELECT DISTINCT cluster_id, db_name, 'database' AS object_type, NULL::BIGINT AS object_oid, NULL::VARCHAR AS kind, owner_oid, acl
  FROM catalog_databases
  UNION ALL
  SELECT DISTINCT cluster_id, db_name, 'schema', schema_oid, NULL, owner_oid, acl FROM catalog_schemas
  UNION ALL
  SELECT DISTINCT cluster_id, db_name, 'relation', rel_oid, rel_kind, owner_oid, acl FROM catalog_relations
  UNION ALL
  SELECT DISTINCT cluster_id, db_name, 'function', func_oid, func_kind, owner_oid, acl FROM catalog_functions
),
items AS (SELECT o.cluster_id, o.db_name, o.object_type, o.object_oid, unnest(o.acl) AS item FROM objs o WHERE o.acl IS NOT NULL),
parsed AS (
  SELECT cluster_id, db_name, object_type, object_oid,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 1) AS g_raw,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 2) AS letters
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
tokens AS (
  SELECT cluster_id, db_name, object_type, object_oid,
         CASE WHEN g_raw = '' THEN 'PUBLIC'
              WHEN length(g_raw) >= 2 AND g_raw[1] = '"' AND g_raw[-1] = '"' THEN replace(g_raw[2:-2], '""', '"')
              ELSE g_raw END AS grantee,
         unnest(regexp_extract_all(letters, '[^*]\*?')) AS tok
  FROM parsed
),
explicit AS (
  SELECT cluster_id, db_name, object_type, object_oid, grantee,
         CASE tok[1] WHEN 'r' THEN 'SELECT' WHEN 'a' THEN 'INSERT' WHEN 'w' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                     WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES' WHEN 't' THEN 'TRIGGER' WHEN 'X' THEN 'EXECUTE'
                     WHEN 'U' THEN 'USAGE' WHEN 'C' THEN 'CREATE' WHEN 'c' THEN 'CONNECT' WHEN 'T' THEN 'TEMPORARY'
                     ELSE tok[1] END AS privilege
  FROM tokens
),
allp AS (
  SELECT o.*, unnest(CASE WHEN object_type = 'database' THEN ['CREATE', 'TEMPORARY', 'CONNECT']
                          WHEN object_type = 'schema' THEN ['USAGE', 'CREATE']
                          WHEN object_type = 'function' THEN ['EXECUTE']
                          WHEN kind = 'S' THEN ['SELECT', 'UPDATE', 'USAGE']
                          ELSE ['INSERT', 'SELECT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER'] END) AS privilege
  FROM objs o
),
grants AS (
  SELECT * FROM explicit
  UNION ALL
  SELECT a.cluster_id, a.db_name, a.object_type, a.object_oid, w.role_name, a.privilege
  FROM allp a JOIN roles w ON w.cluster_id = a.cluster_id AND w.role_oid = a.owner_oid WHERE a.acl IS NULL
  UNION ALL
  SELECT cluster_id, db_name, object_type, object_oid, 'PUBLIC', unnest(['CONNECT', 'TEMPORARY'])
  FROM objs WHERE acl IS NULL AND object_type = 'database'
  UNION ALL
  SELECT cluster_id, db_name, object_type, object_oid, 'PUBLIC', 'EXECUTE'
  FROM objs WHERE acl IS NULL AND object_type = 'function'
),
held AS (
  SELECT p.request_id, p.db_name, p.role_name, g.object_type, g.object_oid, g.privilege, p.principal AS via
  FROM princ p JOIN grants g ON g.cluster_id = p.cluster_id AND g.db_name = p.db_name AND g.grantee = p.principal
  UNION ALL
  SELECT f.request_id, f.db_name, f.role_name, g.object_type, g.object_oid, g.privilege, 'PUBLIC'
  FROM flags f JOIN grants g ON g.cluster_id = f.cluster_id AND g.db_name = f.db_name AND g.grantee = 'PUBLIC'
  UNION ALL
  SELECT f.request_id, f.db_name, f.role_name, o.object_type, o.object_oid,
         CASE WHEN o.object_type = 'schema' THEN 'USAGE' ELSE 'SELECT' END, 'pg_read_all_data'
  FROM flags f JOIN objs o ON o.cluster_id = f.cluster_id AND o.db_name = f.db_name
  WHERE f.reads_all AND o.object_type IN ('schema', 'relation')
  UNION ALL
  SELECT f.request_id, f.db_name, f.role_name, o.object_type, o.object_oid,
         unnest(CASE WHEN o.object_type = 'schema' THEN ['USAGE'] ELSE ['INSERT', 'UPDATE', 'DELETE'] END), 'pg_write_all_data'
  FROM flags f JOIN objs o ON o.cluster_id = f.cluster_id AND o.db_name = f.db_name
  WHERE f.writes_all AND o.object_type IN ('schema', 'relation')
  UNION ALL
  SELECT f.request_id, f.db_name, f.role_name, a.object_type, a.object_oid, a.privilege, NULL
  FROM flags f JOIN allp a ON a.cluster_id = f.cluster_id AND a.db_name = f.db_name WHERE f.is_super
),
eff AS (SELECT DISTINCT request_id, db_name, role_name, object_type, object_oid, privilege FROM held),
ts AS (
  SELECT DISTINCT s.request_id, s.cluster_id, s.db_name, c.schema_oid, c.schema_name
  FROM scope s JOIN catalog_schemas c ON c.cluster_id = s.cluster_id AND c.db_name = s.db_name
  WHERE c.schema_name <> 'information_schema' AND c.schema_name NOT LIKE 'pg_%'
    AND (s.schema_filter = '' OR c.schema_name = s.schema_filter)
),
tobj AS (
  SELECT DISTINCT ts.request_id, ts.cluster_id, ts.db_name, CASE WHEN r.rel_kind = 'S' THEN 'sequence' ELSE 'table' END AS kind_class,
         'relation' AS object_type, r.rel_oid AS object_oid, ts.schema_name, r.rel_name AS object_name
  FROM ts JOIN catalog_relations r USING (cluster_id, db_name, schema_oid) WHERE r.rel_kind IN ('r', 'p', 'S')
  UNION ALL
  SELECT DISTINCT ts.request_id, ts.cluster_id, ts.db_name, 'function', 'function', f.func_oid, ts.schema_name, f.func_name
  FROM ts JOIN catalog_functions f USING (cluster_id, db_name, schema_oid)
)
SELECT f.request_id, f.db_name, f.role_name,
       EXISTS (SELECT 1 FROM eff e WHERE e.request_id = f.request_id AND e.db_name = f.db_name AND e.role_name = f.role_name AND e.object_type = 'database' AND e.privilege = 'CONNECT') AS can_connect,
       EXISTS (SELECT 1 FROM eff e WHERE e.request_id = f.request_id AND e.db_name = f.db_name AND e.role_name = f.role_name AND e.object_type = 'database' AND e.privilege = 'CREATE') AS can_create,
       EXISTS (SELECT 1 FROM eff e WHERE e.request_id = f.request_id AND e.db_name = f.db_name AND e.role_name = f.role_name AND e.object_type = 'database' AND e.privilege = 'TEMPORARY') AS can_temp
FROM flags f
