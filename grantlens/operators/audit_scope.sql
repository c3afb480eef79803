-- Each audit request with target roles, resolved to its cluster's visited databases.
WITH req AS (
  SELECT request_id, lower(trim(host)) || ':' || trim(port) AS cluster_id, database, schemas AS schema_filter
  FROM tool_requests t
  WHERE tool = 'validate'
    AND EXISTS (SELECT 1 FROM (SELECT unnest(string_split(t.roles, ',')) AS r) WHERE trim(r) <> '')
), dbs AS (SELECT DISTINCT cluster_id, db_name FROM catalog_databases WHERE NOT is_template AND allow_conn)
SELECT r.request_id, r.cluster_id, d.db_name, r.schema_filter
FROM req r JOIN dbs d ON d.cluster_id = r.cluster_id AND (trim(r.database) = '' OR d.db_name = r.database)
