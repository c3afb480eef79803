-- Table privileges that login roles gained or lost between successive exports: all holdings of every export are compared.
WITH RECURSIVE
ranked AS (
  SELECT export_id, cluster_id, body::JSON AS body, row_number() OVER (PARTITION BY cluster_id ORDER BY exported_ts, export_id) AS place
  FROM (SELECT * FROM catalog_exports WHERE json_valid(body))
  WHERE json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.roles') = 'ARRAY'
    AND json_type(body::JSON, '$.members') = 'ARRAY' AND json_type(body::JSON, '$.relations') = 'ARRAY'
),
roles AS (
  SELECT DISTINCT cluster_id, place, (r->>'oid')::BIGINT AS oid, r->>'name' AS name, coalesce((r->>'login')::BOOLEAN, false) AS login,
         coalesce((r->>'super')::BOOLEAN, false) AS super, coalesce((r->>'inherit')::BOOLEAN, false) AS inherit
  FROM (SELECT cluster_id, place, unnest((body->'roles')::JSON[]) AS r FROM ranked)
),
edges AS (
  SELECT DISTINCT e.cluster_id, e.place, e.src, e.dst
  FROM (SELECT cluster_id, place, (m->>'member')::BIGINT AS src, (m->>'parent')::BIGINT AS dst, (m->>'inherit_option')::BOOLEAN AS passes
        FROM (SELECT cluster_id, place, unnest((body->'members')::JSON[]) AS m FROM ranked)) e
  JOIN roles s ON s.cluster_id = e.cluster_id AND s.place = e.place AND s.oid = e.src
  JOIN roles d ON d.cluster_id = e.cluster_id AND d.place = e.place AND d.oid = e.dst
  WHERE coalesce(e.passes, s.inherit)
),
reach(cluster_id, place, root, node) AS (
  SELECT cluster_id, place, oid, oid FROM roles
  UNION
  SELECT r.cluster_id, r.place, r.root, e.dst FROM reach r JOIN edges e ON e.cluster_id = r.cluster_id AND e.place = r.place AND e.src = r.node
),
acting AS (
  SELECT l.cluster_id, l.place, l.name AS role_name, p.name AS principal
  FROM roles l JOIN reach r ON r.cluster_id = l.cluster_id AND r.place = l.place AND r.root = l.oid
  JOIN roles p ON p.cluster_id = r.cluster_id AND p.place = r.place AND p.oid = r.node
  WHERE l.login
  UNION SELECT cluster_id, place, name, '*everyone' FROM roles WHERE login
  UNION SELECT cluster_id, place, name, '*super' FROM roles WHERE login AND super
),
tables AS (
  SELECT DISTINCT cluster_id, place, t->>'db' AS db_name, (t->>'oid')::BIGINT AS rel_oid, (t->>'owner')::BIGINT AS owner,
         CASE WHEN json_type(t, '$.acl') = 'ARRAY' THEN (t->'acl')::VARCHAR[] END AS acl
  FROM (SELECT cluster_id, place, unnest((body->'relations')::JSON[]) AS t FROM ranked)
  WHERE t->>'kind' IN ('r', 'p')
),
items AS (SELECT * EXCLUDE (acl, owner), unnest(acl) AS item FROM tables WHERE acl IS NOT NULL),
letters AS (
  SELECT cluster_id, place, db_name, rel_oid, regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/', 1) AS raw,
         unnest(string_split(replace(regexp_extract(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/', 2), '*', ''), '')) AS letter
  FROM items WHERE regexp_matches(item, '^("(?:[^"]|"")*"|[^=/"]*)=([^/]*)/("(?:[^"]|"")*"|[^=/"]*)$')
),
granted AS (
  SELECT cluster_id, place, db_name, rel_oid,
         CASE WHEN raw = '' THEN '*everyone' WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS principal,
         CASE letter WHEN 'r' THEN 'SELECT' WHEN 'a' THEN 'INSERT' WHEN 'w' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'D' THEN 'TRUNCATE'
                     WHEN 'x' THEN 'REFERENCES' WHEN 't' THEN 'TRIGGER' WHEN 'X' THEN 'EXECUTE' WHEN 'U' THEN 'USAGE' WHEN 'C' THEN 'CREATE'
                     WHEN 'c' THEN 'CONNECT' WHEN 'T' THEN 'TEMPORARY' ELSE letter END AS privilege
  FROM letters WHERE letter <> ''
  UNION ALL
  SELECT t.cluster_id, t.place, t.db_name, t.rel_oid, o.name, unnest(['INSERT', 'SELECT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER'])
  FROM tables t JOIN roles o ON o.cluster_id = t.cluster_id AND o.place = t.place AND o.oid = t.owner WHERE t.acl IS NULL
  UNION ALL
  SELECT cluster_id, place, db_name, rel_oid, '*super', unnest(['INSERT', 'SELECT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER']) FROM tables
  UNION ALL
  SELECT cluster_id, place, db_name, rel_oid, 'pg_read_all_data', 'SELECT' FROM tables
  UNION ALL
  SELECT cluster_id, place, db_name, rel_oid, 'pg_write_all_data', unnest(['INSERT', 'UPDATE', 'DELETE']) FROM tables
),
held AS (
  SELECT DISTINCT a.cluster_id, a.place, a.role_name, g.db_name, g.rel_oid, g.privilege
  FROM acting a JOIN granted g ON g.cluster_id = a.cluster_id AND g.place = a.place AND g.principal = a.principal
)
SELECT r.export_id, h.cluster_id, h.role_name, h.db_name, h.rel_oid, h.privilege, 'gained' AS change
FROM held h JOIN ranked r ON r.cluster_id = h.cluster_id AND r.place = h.place
LEFT JOIN held b ON b.cluster_id = h.cluster_id AND b.place = h.place - 1 AND b.role_name = h.role_name
  AND b.db_name = h.db_name AND b.rel_oid = h.rel_oid AND b.privilege = h.privilege
WHERE h.place > 1 AND b.place IS NULL
UNION ALL
SELECT r.export_id, h.cluster_id, h.role_name, h.db_name, h.rel_oid, h.privilege, 'lost'
FROM held h JOIN ranked r ON r.cluster_id = h.cluster_id AND r.place = h.place + 1
LEFT JOIN held a ON a.cluster_id = h.cluster_id AND a.place = h.place + 1 AND a.role_name = h.role_name
  AND a.db_name = h.db_name AND a.rel_oid = h.rel_oid AND a.privilege = h.privilege
WHERE a.place IS NULL
