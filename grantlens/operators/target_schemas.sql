-- Non-system schemas of each audited database that pass the request's schema filter.
WITH req AS (
  SELECT request_id, lower(trim(host)) || ':' || trim(port) AS cluster_id, database, schemas AS schema_filter
  FROM tool_requests t
  WHERE tool = 'validate'
    AND EXISTS (SELECT 1 FROM (SELECT unnest(string_split(t.roles, ',')) AS r) WHERE trim(r) <> '')
), dbs AS (SELECT DISTINCT cluster_id, db_name FROM catalog_databases WHERE NOT is_template AND allow_conn),
scope AS (
  SELECT r.request_id, r.cluster_id, d.db_name, r.schema_filter
  FROM req r JOIN dbs d ON d.cluster_id = r.cluster_id AND (trim(r.database) = '' OR d.db_name = r.database)
)
SELECT DISTINCT s.request_id, s.db_name, c.schema_oid, c.schema_name
FROM scope s JOIN catalog_schemas c ON c.cluster_id = s.cluster_id AND c.db_name = s.db_name
WHERE c.schema_name <> 'information_schema' AND c.schema_name NOT LIKE 'pg_%'
  AND (s.schema_filter = '' OR c.schema_name = s.schema_filter)
