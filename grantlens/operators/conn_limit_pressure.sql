-- Limited roles' peak concurrent sessions (collector included) against their connection limit.
WITH per AS (
  SELECT cluster_id, sample_ts, usename, count(DISTINCT pid) AS n
  FROM activity_samples WHERE usename IS NOT NULL GROUP BY ALL
), peaks AS (
  SELECT cluster_id, usename, max(n) AS peak, min(sample_ts) FILTER (WHERE n = m) AS peak_ts
  FROM (SELECT *, max(n) OVER (PARTITION BY cluster_id, usename) AS m FROM per) GROUP BY cluster_id, usename
), roles AS (SELECT DISTINCT cluster_id, role_name, conn_limit FROM catalog_roles WHERE conn_limit >= 0)
SELECT r.cluster_id, r.role_name, r.conn_limit, coalesce(p.peak, 0)::BIGINT AS peak_sessions, p.peak_ts,
       coalesce(p.peak, 0) >= r.conn_limit AS at_limit
FROM roles r LEFT JOIN peaks p ON p.cluster_id = r.cluster_id AND p.usename = r.role_name
