-- Shard-remap entries appended to cluster_east_new's DDL log.
WITH own AS (SELECT * FROM ddl_ops WHERE cluster = 'cluster_east_new'),
head AS (
    SELECT id, txn_id FROM (SELECT *, row_number() OVER (ORDER BY id DESC) AS rn FROM own) WHERE rn = 1
),
dbs AS (
    SELECT DISTINCT n.datname FROM node_databases n JOIN compute_nodes c USING (node_id)
    WHERE c.db_cluster_id = 3 AND NOT n.datistemplate
),
num AS (SELECT datname, row_number() OVER (ORDER BY datname) - 1 AS k FROM dbs),
remap AS (
    SELECT (h.id + 10 + k)::BIGINT AS id, '' AS objname, datname AS db_name, 'postgres' AS schema_name, 'postgres' AS user_name,
           'none' AS role_name, '"$user", public' AS search_path, 'remap_shardid' AS optype, 'others' AS objtype,
           TIMESTAMP '2026-03-31 06:00:00' AS when_logged, '1:17,2:18' AS sql_src, '' AS sql_storage_node,
           0 AS target_shard_id, 0 AS initiator, h.txn_id, 'cluster_east_new' AS cluster
    FROM num, head h
)
SELECT * FROM remap
