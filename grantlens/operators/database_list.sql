-- Databases an audit visits: not templates and accepting connections.
SELECT DISTINCT cluster_id, db_name FROM catalog_databases WHERE NOT is_template AND allow_conn
