-- Relations routed to different shards on nodes of one cluster.
WITH r AS (SELECT c.db_cluster_id AS cluster_id, r.* FROM relations r JOIN compute_nodes c USING (node_id))
SELECT cluster_id, db, nspname, relname,
       list_sort(list(DISTINCT relshardid) FILTER (WHERE relshardid IS NOT NULL)) AS shard_ids,
       bool_or(relshardid IS NULL) AS has_null, count(*)::BIGINT AS nodes, list_sort(list(node_id)) AS node_ids
FROM r GROUP BY cluster_id, db, nspname, relname
HAVING count(DISTINCT relshardid) + max(CASE WHEN relshardid IS NULL THEN 1 ELSE 0 END) > 1
