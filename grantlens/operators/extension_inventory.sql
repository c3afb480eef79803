-- Clusters and non-template databases per installed extension name.
WITH d AS (SELECT DISTINCT cluster_id, db_name, unnest(extensions) AS extension_name
           FROM catalog_databases WHERE NOT is_template)
SELECT extension_name, count(DISTINCT cluster_id)::BIGINT AS clusters,
       count(DISTINCT (cluster_id, db_name))::BIGINT AS databases
FROM d GROUP BY extension_name
