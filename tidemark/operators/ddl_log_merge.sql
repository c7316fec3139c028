-- cluster_east's DDL log upserted into cluster_east_new's by id.
WITH s AS (SELECT DISTINCT ON (id) * FROM ddl_ops WHERE cluster = 'cluster_east'),
t AS (SELECT DISTINCT ON (id) * FROM ddl_ops WHERE cluster = 'cluster_east_new'),
merged AS (
    SELECT id, objname, db_name, schema_name, user_name, role_name, search_path, optype, objtype, when_logged, sql_src,
           sql_storage_node, target_shard_id, 1024 AS initiator, txn_id, 'cluster_east_new' AS cluster FROM s
    UNION ALL
    SELECT id, objname, db_name, schema_name, user_name, role_name, search_path, optype, objtype, when_logged, sql_src, sql_storage_node, target_shard_id, initiator, txn_id, cluster FROM t WHERE id NOT IN (SELECT id FROM s)
)
SELECT * FROM merged
