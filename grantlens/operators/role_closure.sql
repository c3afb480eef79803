-- Every role's inherited principals (itself included) along edges that pass privileges.
WITH RECURSIVE roles AS (SELECT DISTINCT cluster_id, role_oid, role_name, inherit FROM catalog_roles),
edges AS (
  SELECT DISTINCT e.cluster_id, e.member_oid AS src, e.parent_oid AS dst
  FROM catalog_members e JOIN roles m ON m.cluster_id = e.cluster_id AND m.role_oid = e.member_oid
  JOIN roles p ON p.cluster_id = e.cluster_id AND p.role_oid = e.parent_oid
  WHERE coalesce(e.inherit_option, m.inherit)
), reach(cluster_id, root, node) AS (
  SELECT cluster_id, role_oid, role_oid FROM roles
  UNION
  SELECT r.cluster_id, r.root, e.dst FROM reach r JOIN edges e ON e.cluster_id = r.cluster_id AND e.src = r.node
)
SELECT DISTINCT r.cluster_id, a.role_name, b.role_name AS principal
FROM reach r JOIN roles a ON a.cluster_id = r.cluster_id AND a.role_oid = r.root
JOIN roles b ON b.cluster_id = r.cluster_id AND b.role_oid = r.node
