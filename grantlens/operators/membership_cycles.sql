-- Roles that reach themselves over membership edges, with the size of their mutual-reachability group.
WITH RECURSIVE roles AS (SELECT DISTINCT cluster_id, role_oid, role_name FROM catalog_roles),
edges AS (
  SELECT DISTINCT e.cluster_id, e.member_oid AS src, e.parent_oid AS dst FROM catalog_members e
  WHERE EXISTS (SELECT 1 FROM roles m WHERE m.cluster_id = e.cluster_id AND m.role_oid = e.member_oid)
    AND EXISTS (SELECT 1 FROM roles p WHERE p.cluster_id = e.cluster_id AND p.role_oid = e.parent_oid)
), reach(cluster_id, root, node) AS (
  SELECT cluster_id, src, dst FROM edges
  UNION
  SELECT r.cluster_id, r.root, e.dst FROM reach r JOIN edges e ON e.cluster_id = r.cluster_id AND e.src = r.node
), cyc AS (SELECT cluster_id, root FROM reach WHERE root = node)
SELECT c.cluster_id, n.role_name, count(*)::BIGINT AS cycle_size
FROM cyc c JOIN reach a ON a.cluster_id = c.cluster_id AND a.root = c.root
JOIN reach b ON b.cluster_id = a.cluster_id AND b.root = a.node AND b.node = a.root
JOIN roles n ON n.cluster_id = c.cluster_id AND n.role_oid = c.root
GROUP BY c.cluster_id, c.root, n.role_name
