-- Distinct server start times seen by probes per cluster.
WITH ev AS (
  SELECT DISTINCT ON (run_id, worker_id, seq) * FROM probe_log
  WHERE kind IN ('start_read', 'check_ok') AND server_start_ts IS NOT NULL
)
SELECT cluster_id, server_start_ts, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*)::BIGINT AS observations, count(DISTINCT run_id)::BIGINT AS runs
FROM ev GROUP BY cluster_id, server_start_ts
