-- Top ten clusters by peak sessions, ties by cluster id.
WITH per AS (
  SELECT cluster_id, sample_ts, count(DISTINCT CASE WHEN pid <> collector_pid THEN pid END) AS n
  FROM activity_samples GROUP BY cluster_id, sample_ts
), peaks AS (SELECT cluster_id, max(n)::BIGINT AS peak_sessions FROM per GROUP BY cluster_id)
SELECT (row_number() OVER (ORDER BY peak_sessions DESC, cluster_id))::INTEGER AS rank, cluster_id, peak_sessions
FROM peaks QUALIFY rank <= 10
