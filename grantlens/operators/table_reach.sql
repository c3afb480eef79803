-- Login roles that can read, and that can change, each base table: every role is tried on every table.
WITH RECURSIVE
roles AS (SELECT DISTINCT cluster_id, role_oid, role_name, inherit, is_super, can_login FROM catalog_roles),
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
dbs AS (SELECT DISTINCT cluster_id, db_name, owner_oid, acl FROM catalog_databases WHERE NOT is_template AND allow_conn),
acting AS (  -- login role -> name of a role it acts as, in each database
  SELECT d.cluster_id, d.db_name, r.root, p.role_name AS principal
  FROM dbs d JOIN reach r ON r.cluster_id = d.cluster_id
  JOIN roles p ON p.cluster_id = r.cluster_id AND p.role_oid = r.node
  UNION
  SELECT d.cluster_id, d.db_name, r.root, p.role_name
  FROM dbs d JOIN reach r ON r.cluster_id = d.cluster_id AND r.node = d.owner_oid
  JOIN roles o ON o.cluster_id = d.cluster_id AND o.role_oid = d.owner_oid AND o.inherit
  JOIN roles g ON g.cluster_id = d.cluster_id AND g.role_name = 'pg_database_owner'
  JOIN reach r2 ON r2.cluster_id = g.cluster_id AND r2.root = g.role_oid
  JOIN roles p ON p.cluster_id = r2.cluster_id AND p.role_oid = r2.node
),
objs AS (
  SELECT cluster_id, db_name, 'database' AS object_type, 0::BIGINT AS oid, owner_oid, acl FROM dbs
  UNION ALL SELECT DISTINCT cluster_id, db_name, 'schema', schema_oid, owner_oid, acl FROM catalog_schemas
  UNION ALL SELECT DISTINCT cluster_id, db_name, 'table', rel_oid, owner_oid, acl FROM catalog_relations WHERE rel_kind IN ('r', 'p')
),
items AS (SELECT * EXCLUDE (acl, owner_oid), unnest(acl) AS item FROM objs WHERE acl IS NOT NULL),
parsed AS (
  SELECT *, regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/', 1) AS raw,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/', 2) AS letters
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
grants AS (  -- null grantee: everyone
  SELECT cluster_id, db_name, object_type, oid,
         CASE WHEN raw = '' THEN NULL WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS grantee,
         unnest(string_split(replace(letters, '*', ''), '')) AS letter
  FROM parsed
  UNION ALL
  SELECT o.cluster_id, o.db_name, o.object_type, o.oid, w.role_name, unnest(['c', 'U', 'r', 'a'])
  FROM objs o JOIN roles w ON w.cluster_id = o.cluster_id AND w.role_oid = o.owner_oid WHERE o.acl IS NULL
  UNION ALL
  SELECT cluster_id, db_name, object_type, oid, NULL, 'c' FROM objs WHERE acl IS NULL AND object_type = 'database'
  UNION ALL
  SELECT cluster_id, db_name, object_type, oid, unnest(['pg_read_all_data', 'pg_write_all_data']), 'U' FROM objs WHERE object_type = 'schema'
  UNION ALL
  SELECT cluster_id, db_name, object_type, oid, 'pg_read_all_data', 'r' FROM objs WHERE object_type = 'table'
  UNION ALL
  SELECT cluster_id, db_name, object_type, oid, 'pg_write_all_data', 'a' FROM objs WHERE object_type = 'table'
),
wanted AS (
  SELECT DISTINCT cluster_id, db_name, object_type, oid, grantee,
         CASE WHEN letter IN ('a', 'w', 'd', 'D') THEN 'write' ELSE letter END AS need
  FROM grants
  WHERE (object_type = 'database' AND letter = 'c') OR (object_type = 'schema' AND letter = 'U')
     OR (object_type = 'table' AND letter IN ('r', 'a', 'w', 'd', 'D'))
),
held AS (
  SELECT w.cluster_id, w.db_name, w.object_type, w.oid, w.need, a.root
  FROM wanted w JOIN acting a ON a.cluster_id = w.cluster_id AND a.db_name = w.db_name AND a.principal = w.grantee
  UNION
  SELECT w.cluster_id, w.db_name, w.object_type, w.oid, w.need, r.role_oid
  FROM wanted w JOIN roles r ON r.cluster_id = w.cluster_id WHERE w.grantee IS NULL
  UNION
  SELECT o.cluster_id, o.db_name, o.object_type, o.oid, unnest(['c', 'U', 'r', 'write']), r.role_oid
  FROM objs o JOIN roles r ON r.cluster_id = o.cluster_id AND r.is_super
),
tables AS (
  SELECT DISTINCT t.cluster_id, t.db_name, t.rel_oid, s.schema_oid, s.schema_name, t.rel_name AS table_name
  FROM catalog_relations t JOIN dbs USING (cluster_id, db_name)
  JOIN catalog_schemas s ON s.cluster_id = t.cluster_id AND s.db_name = t.db_name AND s.schema_oid = t.schema_oid
  WHERE t.rel_kind IN ('r', 'p') AND s.schema_name <> 'information_schema' AND s.schema_name NOT LIKE 'pg_%'
),
reached AS (
  SELECT t.cluster_id, t.db_name, t.rel_oid, h.need, count(DISTINCT h.root) AS roles
  FROM tables t
  JOIN held h ON h.cluster_id = t.cluster_id AND h.db_name = t.db_name AND h.object_type = 'table' AND h.oid = t.rel_oid
  JOIN held s ON s.cluster_id = t.cluster_id AND s.db_name = t.db_name AND s.object_type = 'schema' AND s.oid = t.schema_oid AND s.need = 'U' AND s.root = h.root
  JOIN held d ON d.cluster_id = t.cluster_id AND d.db_name = t.db_name AND d.object_type = 'database' AND d.need = 'c' AND d.root = h.root
  JOIN roles r ON r.cluster_id = t.cluster_id AND r.role_oid = h.root AND r.can_login
  GROUP BY ALL
)
SELECT t.cluster_id, t.db_name, t.rel_oid, t.schema_name, t.table_name,
       coalesce(r.roles, 0)::BIGINT AS readers, coalesce(w.roles, 0)::BIGINT AS writers
FROM tables t
LEFT JOIN reached r ON r.cluster_id = t.cluster_id AND r.db_name = t.db_name AND r.rel_oid = t.rel_oid AND r.need = 'r'
LEFT JOIN reached w ON w.cluster_id = t.cluster_id AND w.db_name = t.db_name AND w.rel_oid = t.rel_oid AND w.need = 'write'
