-- Whether each tool request's cluster, database and named roles exist in the fleet.
WITH req AS (SELECT *, lower(trim(host)) || ':' || trim(port) AS cluster_id FROM tool_requests),
names AS (
  SELECT DISTINCT request_id, cluster_id, trim(r) AS role_name
  FROM (SELECT *, unnest(string_split(roles, ',')) AS r FROM req WHERE tool = 'validate') WHERE trim(r) <> ''
), counts AS (
  SELECT n.request_id, count(*) AS named,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_roles c WHERE c.cluster_id = n.cluster_id AND c.role_name = n.role_name)) AS missing
  FROM names n GROUP BY n.request_id
)
SELECT q.request_id, q.tool, q.cluster_id,
       EXISTS (SELECT 1 FROM catalog_roles c WHERE c.cluster_id = q.cluster_id) AS cluster_known,
       trim(q.database) = '' OR EXISTS (SELECT 1 FROM catalog_databases d WHERE d.cluster_id = q.cluster_id AND d.db_name = q.database) AS database_known,
       CASE WHEN q.tool = 'validate' THEN coalesce(c.named, 0) END::BIGINT AS roles_named,
       CASE WHEN q.tool = 'validate' THEN coalesce(c.missing, 0) END::BIGINT AS roles_missing
FROM req q LEFT JOIN counts c ON c.request_id = q.request_id
