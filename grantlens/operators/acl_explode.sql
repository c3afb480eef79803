-- One row per object, grantor, grantee and privilege of every non-empty ACL.
WITH objs AS (
  SELECT DISTINCT cluster_id, db_name, 'database' AS object_type, NULL::BIGINT AS object_oid, NULL::BIGINT AS schema_oid,
         NULL::VARCHAR AS kind, db_name AS object_name, owner_oid, acl
  FROM catalog_databases
  UNION ALL SELECT DISTINCT cluster_id, db_name, 'schema', schema_oid, schema_oid, NULL, schema_name, owner_oid, acl FROM catalog_schemas
  UNION ALL SELECT DISTINCT cluster_id, db_name, 'relation', rel_oid, schema_oid, rel_kind, rel_name, owner_oid, acl FROM catalog_relations
  UNION ALL SELECT DISTINCT cluster_id, db_name, 'function', func_oid, schema_oid, func_kind, func_name, owner_oid, acl FROM catalog_functions
),
items AS (SELECT cluster_id, db_name, object_type, object_oid, unnest(acl) AS item FROM objs WHERE acl IS NOT NULL),
parsed AS (
  SELECT cluster_id, db_name, object_type, object_oid, item,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 1) AS g_raw, regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 2) AS letters,
         regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$', 3) AS r_raw
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
tokens AS (
  SELECT cluster_id, db_name, object_type, object_oid, item, CASE WHEN g_raw = '' THEN 'PUBLIC' ELSE CASE WHEN length(g_raw) >= 2 AND g_raw[1] = '"' AND g_raw[-1] = '"' THEN replace(g_raw[2:-2], '""', '"') ELSE g_raw END END AS grantee, CASE WHEN length(r_raw) >= 2 AND r_raw[1] = '"' AND r_raw[-1] = '"' THEN replace(r_raw[2:-2], '""', '"') ELSE r_raw END AS grantor,
         unnest(regexp_extract_all(letters, '[^*]\*?')) AS tok
  FROM parsed
),
exploded AS (SELECT cluster_id, db_name, object_type, object_oid, item, grantee, grantor, CASE tok[1] WHEN 'r' THEN 'SELECT' WHEN 'a' THEN 'INSERT' WHEN 'w' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                     WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES' WHEN 't' THEN 'TRIGGER' WHEN 'X' THEN 'EXECUTE'
                     WHEN 'U' THEN 'USAGE' WHEN 'C' THEN 'CREATE' WHEN 'c' THEN 'CONNECT' WHEN 'T' THEN 'TEMPORARY'
                     ELSE tok[1] END AS privilege, length(tok) = 2 AS is_grantable FROM tokens)
SELECT cluster_id, db_name, object_type, object_oid, grantor, grantee, privilege, bool_or(is_grantable) AS is_grantable
FROM exploded GROUP BY ALL
