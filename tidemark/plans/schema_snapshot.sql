-- Sorted table definitions per cluster and database, with DDL progress.
WITH first AS (
    SELECT cluster_name AS cluster, min(node_id) AS node_id FROM compute_nodes WHERE node_state = 'active' GROUP BY 1
),
r AS (
    SELECT f.cluster, r.db, r.nspname || '.' || r.relname || '@' || coalesce(CAST(r.relshardid AS VARCHAR), 'all') AS d
    FROM relations r JOIN first f USING (node_id)
    WHERE r.db NOT IN ('postgres', 'template0', 'template1')
),
g AS (SELECT cluster, db, list_sort(list_distinct(list(d))) AS definitions FROM r GROUP BY cluster, db)
SELECT g.cluster, g.db, g.definitions,
       (SELECT max(o.id) FROM ddl_ops o WHERE o.cluster = g.cluster AND o.db_name = g.db) AS ddl_id,
       TIMESTAMP '2026-03-31 03:00:00' AS snapshot_ts
FROM g
