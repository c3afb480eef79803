-- Probe failures per run and kind.
WITH ev AS (SELECT DISTINCT ON (run_id, worker_id, seq) * FROM probe_log)
SELECT run_id, kind, count(*)::BIGINT AS events, count(DISTINCT worker_id)::BIGINT AS workers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ev
WHERE kind IN ('open_failed', 'connect_failed', 'ping_failed', 'start_read_failed', 'keepalive_failed', 'check_failed')
GROUP BY run_id, kind
