-- Sessions idle in an open transaction for at least 300 seconds, with the worst idle time.
WITH q AS (
  SELECT cluster_id, pid, backend_start, sample_ts, max(usename) AS usename, max(datname) AS datname,
         max((epoch_us(sample_ts) - epoch_us(state_change)) / 1e6) AS idle
  FROM activity_samples
  WHERE state IN ('idle in transaction', 'idle in transaction (aborted)') AND state_change IS NOT NULL
  GROUP BY cluster_id, pid, backend_start, sample_ts
), k AS (SELECT * FROM q WHERE idle >= 300)
SELECT cluster_id, pid, backend_start, min(sample_ts) AS first_seen, max(idle)::DOUBLE AS max_idle_seconds,
       arg_max_null(usename, (idle, -epoch_us(sample_ts))) AS usename,
       arg_max_null(datname, (idle, -epoch_us(sample_ts))) AS datname
FROM k GROUP BY cluster_id, pid, backend_start
