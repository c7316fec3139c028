-- What a merge of cluster_east into cluster_east_new would do per id.
WITH s AS (SELECT DISTINCT ON (id) * FROM ddl_ops WHERE cluster = 'cluster_east'),
t AS (SELECT DISTINCT ON (id) * FROM ddl_ops WHERE cluster = 'cluster_east_new')
SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'keep' ELSE 'replace' END AS action,
    CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN NOT (
        s.objname IS NOT DISTINCT FROM t.objname AND s.db_name IS NOT DISTINCT FROM t.db_name
        AND s.schema_name IS NOT DISTINCT FROM t.schema_name AND s.user_name IS NOT DISTINCT FROM t.user_name
        AND s.role_name IS NOT DISTINCT FROM t.role_name AND s.search_path IS NOT DISTINCT FROM t.search_path
        AND s.optype IS NOT DISTINCT FROM t.optype AND s.objtype IS NOT DISTINCT FROM t.objtype
        AND s.when_logged IS NOT DISTINCT FROM t.when_logged AND s.sql_src IS NOT DISTINCT FROM t.sql_src
        AND s.sql_storage_node IS NOT DISTINCT FROM t.sql_storage_node
        AND s.target_shard_id IS NOT DISTINCT FROM t.target_shard_id AND s.txn_id IS NOT DISTINCT FROM t.txn_id) END AS differs,
    s.when_logged AS source_when, t.when_logged AS target_when
FROM s FULL OUTER JOIN t ON s.id = t.id
