-- Every route, with tables of fenced moves repointed on active nodes.
WITH mv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log WHERE status = 'renamed'
    ) WHERE rn = 1
),
items AS (SELECT job_id, cluster_id, src_shard_id, dst_shard_id, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM mv)),
t AS (
    SELECT DISTINCT job_id, cluster_id, src_shard_id, dst_shard_id, p[1] AS db, p[2] AS sch, p[3] AS tbl
    FROM items WHERE len(p) = 3
),
single AS (
    SELECT * FROM t WHERE (cluster_id, db, sch, tbl) IN (
        SELECT (cluster_id, db, sch, tbl) FROM t GROUP BY cluster_id, db, sch, tbl HAVING count(DISTINCT job_id) = 1)
)
SELECT r.node_id, r.db, r.nspname, r.relnamespace, r.relname,
       CASE WHEN m.dst_shard_id IS NOT NULL THEN m.dst_shard_id ELSE r.relshardid END AS relshardid,
       m.dst_shard_id IS NOT NULL AS moved
FROM relations r LEFT JOIN compute_nodes c USING (node_id)
LEFT JOIN single m ON c.db_cluster_id = m.cluster_id AND r.db = m.db AND r.nspname = m.sch AND r.relname = m.tbl
                  AND r.relshardid = m.src_shard_id AND c.node_state = 'active'
