-- Format, presence and duplicate checks of every job's latest table list.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log) WHERE rn = 1),
items AS (SELECT job_id, cluster_id, src_shard_id, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM latest)),
present AS (
    SELECT DISTINCT c.db_cluster_id, r.db, r.nspname, r.relname, r.relshardid
    FROM relations r JOIN compute_nodes c USING (node_id)
),
x AS (
    SELECT i.*,
        len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AS valid_format,
        EXISTS (SELECT 1 FROM present q WHERE q.db_cluster_id = i.cluster_id AND len(i.p) = 3 AND q.db = i.p[1]
                AND q.nspname = i.p[2] AND q.relname = i.p[3] AND q.relshardid = i.src_shard_id) AS on_source,
        EXISTS (SELECT 1 FROM items j WHERE j.item = i.item AND (j.job_id <> i.job_id OR j.item_no < i.item_no)) AS duplicate
    FROM items i
)
SELECT job_id, item_no::INTEGER AS item_no, item, valid_format, on_source, duplicate, valid_format AND on_source AND NOT duplicate AS ok
FROM x
