-- Every requested role, whether it exists, and its attributes.
WITH tr AS (
  SELECT DISTINCT request_id, lower(trim(host)) || ':' || trim(port) AS cluster_id, trim(r) AS role_name
  FROM (SELECT *, unnest(string_split(roles, ',')) AS r FROM tool_requests WHERE tool = 'validate') WHERE trim(r) <> ''
), roles AS (SELECT DISTINCT * FROM catalog_roles)
SELECT tr.request_id, tr.role_name, c.role_oid IS NOT NULL AS role_exists, c.can_login, c.conn_limit, c.is_super,
       c.inherit, c.create_db, c.create_role, c.replication, c.bypass_rls
FROM tr LEFT JOIN roles c ON c.cluster_id = tr.cluster_id AND c.role_name = tr.role_name
