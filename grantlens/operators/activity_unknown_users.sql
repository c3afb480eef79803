-- Session users that the cluster's role export does not contain.
SELECT cluster_id, usename, count(DISTINCT (sample_ts, pid))::BIGINT AS rows, min(sample_ts) AS first_seen
FROM activity_samples a
WHERE usename IS NOT NULL
  AND EXISTS (SELECT 1 FROM catalog_roles r WHERE r.cluster_id = a.cluster_id)
  AND NOT EXISTS (SELECT 1 FROM catalog_roles r WHERE r.cluster_id = a.cluster_id AND r.role_name = a.usename)
GROUP BY cluster_id, usename
