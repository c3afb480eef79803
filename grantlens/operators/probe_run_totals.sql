-- Final counters, time span, workers and restarts of every probe run.
WITH ev AS (SELECT DISTINCT ON (run_id, worker_id, seq) * FROM probe_log),
started AS (
  SELECT *, sum(CASE WHEN kind = 'start_read' THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS reads
  FROM ev WHERE kind IN ('start_read', 'check_ok') AND server_start_ts IS NOT NULL
), prev AS (
  SELECT *, lag(server_start_ts) OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS old_start
  FROM started WHERE reads >= 1
), restarts AS (
  SELECT run_id, count(*) AS n FROM prev
  WHERE kind = 'check_ok' AND old_start IS NOT NULL AND old_start <> server_start_ts GROUP BY run_id
)
SELECT ev.run_id, any_value(cluster_id) AS cluster_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT worker_id)::BIGINT AS workers,
       count(*) FILTER (WHERE kind = 'connected')::BIGINT AS connected,
       (count(*) FILTER (WHERE kind = 'connected') - count(*) FILTER (WHERE kind IN ('keepalive_failed', 'check_failed')))::BIGINT AS active,
       count(*) FILTER (WHERE kind IN ('open_failed', 'connect_failed', 'ping_failed', 'start_read_failed', 'keepalive_failed', 'check_failed'))::BIGINT AS errors,
       coalesce(any_value(r.n), 0)::BIGINT AS restarts,
       count(*) FILTER (WHERE kind = 'ready')::BIGINT AS workers_ready
FROM ev LEFT JOIN restarts r ON r.run_id = ev.run_id
GROUP BY ev.run_id
