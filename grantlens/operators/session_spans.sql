-- Client sessions rebuilt from samples: first and last seen, samples, most frequent user (ties: smallest).
WITH rows AS (
  SELECT cluster_id, pid, sample_ts, max(backend_start) AS backend_start, max(usename) AS usename
  FROM activity_samples WHERE backend_type = 'client backend' GROUP BY cluster_id, pid, sample_ts
), users AS (
  SELECT cluster_id, pid, backend_start, usename, count(*) AS c FROM rows WHERE usename IS NOT NULL GROUP BY ALL
), best AS (
  SELECT cluster_id, pid, backend_start, usename FROM users
  QUALIFY row_number() OVER (PARTITION BY cluster_id, pid, backend_start ORDER BY c DESC, usename) = 1
)
SELECT r.cluster_id, r.pid, r.backend_start, min(sample_ts) AS first_seen, max(sample_ts) AS last_seen,
       count(*)::BIGINT AS samples, any_value(b.usename) AS usename
FROM rows r LEFT JOIN best b
  ON r.cluster_id = b.cluster_id AND r.pid = b.pid AND r.backend_start IS NOT DISTINCT FROM b.backend_start
GROUP BY r.cluster_id, r.pid, r.backend_start
