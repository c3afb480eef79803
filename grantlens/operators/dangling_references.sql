-- Role OIDs referenced by memberships, owners and default ACLs that the role export lacks.
WITH refs AS (
  SELECT DISTINCT cluster_id, 'catalog_members' AS table_name, 'member_oid' AS column_name, member_oid AS oid, parent_oid AS k1, NULL::VARCHAR AS k2, NULL::BIGINT AS k3, member_oid AS k4 FROM catalog_members
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_members', 'parent_oid', parent_oid, member_oid, NULL, NULL, parent_oid FROM catalog_members
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_databases', 'owner_oid', owner_oid, NULL, db_name, NULL, NULL FROM catalog_databases
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_schemas', 'owner_oid', owner_oid, NULL, db_name, schema_oid, NULL FROM catalog_schemas
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_relations', 'owner_oid', owner_oid, NULL, db_name, rel_oid, NULL FROM catalog_relations
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_functions', 'owner_oid', owner_oid, NULL, db_name, func_oid, NULL FROM catalog_functions
  UNION ALL SELECT DISTINCT cluster_id, 'catalog_default_acls', 'owner_oid', owner_oid, schema_oid, db_name || '/' || obj_kind, NULL, NULL FROM catalog_default_acls
)
SELECT cluster_id, table_name, column_name, oid AS missing_oid, count(*)::BIGINT AS referencing_rows
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM catalog_roles c WHERE c.cluster_id = r.cluster_id AND c.role_oid = r.oid)
GROUP BY ALL
