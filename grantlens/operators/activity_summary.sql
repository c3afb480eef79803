-- Distinct sessions per cluster, sample, user and state, without the collector's own row.
SELECT cluster_id, sample_ts, usename, state, count(DISTINCT pid)::BIGINT AS sessions
FROM activity_samples
WHERE pid <> collector_pid
GROUP BY cluster_id, sample_ts, usename, state
