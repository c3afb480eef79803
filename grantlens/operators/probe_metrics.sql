-- Cumulative probe counters per run at the end of each 15-second window holding events.
WITH ev AS (SELECT DISTINCT ON (run_id, worker_id, seq) * FROM probe_log),
started AS (
  SELECT *, sum(CASE WHEN kind = 'start_read' THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS reads
  FROM ev WHERE kind IN ('start_read', 'check_ok') AND server_start_ts IS NOT NULL
), prev AS (
  SELECT *, lag(server_start_ts) OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS old_start
  FROM started WHERE reads >= 1
), restarts AS (
  SELECT run_id, ts FROM prev WHERE kind = 'check_ok' AND old_start IS NOT NULL AND old_start <> server_start_ts
), windows AS (
  SELECT DISTINCT run_id, make_timestamp((floor(epoch_us(ts) / 15000000)::BIGINT + 1) * 15000000) AS window_end FROM ev
), deltas AS (
  SELECT run_id, ts,
         CASE WHEN kind = 'connected' THEN 1 ELSE 0 END AS connected,
         CASE WHEN kind = 'connected' THEN 1 WHEN kind IN ('keepalive_failed', 'check_failed') THEN -1 ELSE 0 END AS active,
         CASE WHEN kind IN ('open_failed', 'connect_failed', 'ping_failed', 'start_read_failed', 'keepalive_failed', 'check_failed') THEN 1 ELSE 0 END AS errors,
         0 AS restarts,
         CASE WHEN kind = 'ready' THEN 1 ELSE 0 END AS workers_ready
  FROM ev
  UNION ALL SELECT run_id, ts, 0, 0, 0, 1, 0 FROM restarts
)
SELECT w.run_id, w.window_end,
       sum(d.connected)::BIGINT AS connected, sum(d.active)::BIGINT AS active, sum(d.errors)::BIGINT AS errors,
       sum(d.restarts)::BIGINT AS restarts, sum(d.workers_ready)::BIGINT AS workers_ready
FROM windows w JOIN deltas d ON d.run_id = w.run_id AND epoch_us(d.ts) < epoch_us(w.window_end)
GROUP BY w.run_id, w.window_end
