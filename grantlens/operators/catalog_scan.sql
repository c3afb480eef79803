-- Rows read and distinct rows kept per cluster and catalog table.
WITH t AS (
  SELECT cluster_id, 'catalog_roles' AS table_name, count(*) AS rows_read, count(DISTINCT catalog_roles) AS rows_kept FROM catalog_roles GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_members', count(*), count(DISTINCT catalog_members) FROM catalog_members GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_databases', count(*), count(DISTINCT catalog_databases) FROM catalog_databases GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_schemas', count(*), count(DISTINCT catalog_schemas) FROM catalog_schemas GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_relations', count(*), count(DISTINCT catalog_relations) FROM catalog_relations GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_functions', count(*), count(DISTINCT catalog_functions) FROM catalog_functions GROUP BY cluster_id
  UNION ALL SELECT cluster_id, 'catalog_default_acls', count(*), count(DISTINCT catalog_default_acls) FROM catalog_default_acls GROUP BY cluster_id
)
SELECT cluster_id, table_name, rows_read::BIGINT AS rows_read, rows_kept::BIGINT AS rows_kept FROM t
