-- Each cluster's largest per-sample session count, the earliest sample at that count, and its sample count.
WITH per AS (
  SELECT cluster_id, sample_ts, count(DISTINCT CASE WHEN pid <> collector_pid THEN pid END)::BIGINT AS n
  FROM activity_samples GROUP BY cluster_id, sample_ts
)
SELECT cluster_id, max(n)::BIGINT AS peak_sessions,
       min(sample_ts) FILTER (WHERE n = (SELECT max(n) FROM per p2 WHERE p2.cluster_id = per.cluster_id)) AS peak_ts,
       count(*)::BIGINT AS samples
FROM per GROUP BY cluster_id
