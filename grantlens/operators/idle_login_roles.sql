-- Login roles never seen in any sample of a sampled cluster.
SELECT DISTINCT r.cluster_id, r.role_name FROM catalog_roles r
WHERE r.can_login
  AND EXISTS (SELECT 1 FROM activity_samples a WHERE a.cluster_id = r.cluster_id)
  AND NOT EXISTS (SELECT 1 FROM activity_samples a WHERE a.cluster_id = r.cluster_id AND a.usename = r.role_name)
