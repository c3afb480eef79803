-- Superusers and roles inheriting pg_read_all_data or pg_write_all_data.
WITH RECURSIVE roles AS (SELECT DISTINCT cluster_id, role_oid, role_name, inherit, is_super FROM catalog_roles),
edges AS (
  SELECT DISTINCT e.cluster_id, e.member_oid AS src, e.parent_oid AS dst
  FROM catalog_members e JOIN roles m ON m.cluster_id = e.cluster_id AND m.role_oid = e.member_oid
  JOIN roles p ON p.cluster_id = e.cluster_id AND p.role_oid = e.parent_oid
  WHERE coalesce(e.inherit_option, m.inherit)
), reach(cluster_id, root, node) AS (
  SELECT cluster_id, role_oid, role_oid FROM roles
  UNION
  SELECT r.cluster_id, r.root, e.dst FROM reach r JOIN edges e ON e.cluster_id = r.cluster_id AND e.src = r.node
), flags AS (
  SELECT r.cluster_id, r.root,
         bool_or(b.role_name = 'pg_read_all_data') AS reads_all, bool_or(b.role_name = 'pg_write_all_data') AS writes_all
  FROM reach r JOIN roles b ON b.cluster_id = r.cluster_id AND b.role_oid = r.node GROUP BY ALL
)
SELECT DISTINCT n.cluster_id, n.role_name, n.is_super, coalesce(f.reads_all, false) AS reads_all,
       coalesce(f.writes_all, false) AS writes_all
FROM roles n LEFT JOIN flags f ON f.cluster_id = n.cluster_id AND f.root = n.role_oid
WHERE n.is_super OR coalesce(f.reads_all, false) OR coalesce(f.writes_all, false)
