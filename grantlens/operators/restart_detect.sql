-- Restarts: a check whose start time differs from the one remembered since the worker's first start read.
WITH ev AS (
  SELECT DISTINCT ON (run_id, worker_id, seq) cluster_id, run_id, worker_id, seq, ts, kind, server_start_ts
  FROM probe_log WHERE kind IN ('start_read', 'check_ok') AND server_start_ts IS NOT NULL
), started AS (
  SELECT *, sum(CASE WHEN kind = 'start_read' THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS reads
  FROM ev
), prev AS (
  SELECT *, lag(server_start_ts) OVER (PARTITION BY run_id, worker_id ORDER BY seq) AS old_start
  FROM started WHERE reads >= 1
)
SELECT cluster_id, run_id, worker_id, ts, old_start, server_start_ts AS new_start
FROM prev WHERE kind = 'check_ok' AND old_start IS NOT NULL AND old_start <> server_start_ts
