-- Per cluster and UTC hour: samples, mean and maximum sessions per sample.
WITH per AS (
  SELECT cluster_id, sample_ts, count(DISTINCT CASE WHEN pid <> collector_pid THEN pid END) AS n
  FROM activity_samples GROUP BY cluster_id, sample_ts
)
SELECT cluster_id, date_trunc('hour', sample_ts) AS hour_start, count(*)::BIGINT AS samples,
       avg(n)::DOUBLE AS avg_sessions, max(n)::BIGINT AS max_sessions
FROM per GROUP BY ALL
