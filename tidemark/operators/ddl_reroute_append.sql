-- Routing entries of every rerouted move whose cluster and table list are valid.
WITH mv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log WHERE status = 'rerouted'
    ) WHERE rn = 1
),
names AS (SELECT db_cluster_id, count(DISTINCT cluster_name) AS n, min(cluster_name) AS cluster FROM compute_nodes GROUP BY 1),
items AS (SELECT job_id, cluster_id, src_shard_id, dst_shard_id, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM mv)),
good AS (
    SELECT m.job_id, nm.cluster FROM mv m JOIN names nm ON nm.db_cluster_id = m.cluster_id
    WHERE nm.n = 1 AND NOT EXISTS (SELECT 1 FROM items i WHERE i.job_id = m.job_id AND len(i.p) <> 3)
),
head AS (SELECT cluster, max(id) AS h FROM ddl_ops GROUP BY cluster),
x AS (
    SELECT i.*, g.cluster, row_number() OVER (PARTITION BY g.cluster ORDER BY i.job_id, i.item_no) - 1 AS k
    FROM items i JOIN good g USING (job_id)
)
SELECT (coalesce(h.h, 0) + 10 + x.k)::BIGINT AS id, '' AS objname, x.p[1] AS db_name, x.p[2] AS schema_name,
       '' AS user_name, '' AS role_name, NULL::VARCHAR AS search_path, 'others' AS optype, 'others' AS objtype,
       NULL::TIMESTAMP AS when_logged,
       printf('update pg_catalog.pg_class set relshardid=%d where relname=''%s'' and relshardid=%d', x.dst_shard_id, x.p[3], x.src_shard_id) AS sql_src,
       '' AS sql_storage_node, 0 AS target_shard_id, 0 AS initiator, NULL::VARCHAR AS txn_id, x.cluster
FROM x LEFT JOIN head h USING (cluster)
