-- Tables of moves that are ready as a whole, as of the last change logged by the rename.
WITH jobs AS (
  SELECT job_id, min(cluster_id) AS cluster_id, min(src_shard_id) AS src, min(dst_shard_id) AS dst, min(table_list) AS table_list,
    min(logged_at) FILTER (status = 'renamed') AS renamed, min(logged_at) FILTER (status = 'rerouted') AS rerouted
  FROM move_job_log GROUP BY job_id HAVING count(*) FILTER (status = 'renamed') > 0
), marks AS (
  SELECT j.*, (SELECT max((log_file_idx, log_pos)) FROM row_changes r WHERE r.shard_id = j.src AND r.log_ts <= j.renamed) AS fence,
    (SELECT max((log_file_idx, log_pos)) FROM row_changes r WHERE r.shard_id = j.src AND (j.rerouted IS NULL OR r.log_ts <= j.rerouted)) AS reroute
  FROM jobs j
), items AS (
  SELECT DISTINCT m.*, item, string_split(item, '.') AS p, split_part(item, '.', 1) || '_$$_' || split_part(item, '.', 2) AS db_name,
    split_part(item, '.', 3) AS table_name
  FROM (SELECT *, unnest(string_split(table_list, ',')) AS item FROM marks) m
), blocked AS (
  SELECT job_id FROM items i WHERE len(p) <> 3 OR EXISTS (SELECT 1 FROM items o WHERE o.item = i.item AND o.job_id <> i.job_id)
    OR EXISTS (SELECT 1 FROM row_changes r WHERE r.shard_id = i.src AND r.db_name = i.db_name AND r.table_name = i.table_name
      AND (i.fence IS NULL OR (log_file_idx, log_pos) > i.fence) AND (log_file_idx, log_pos) <= i.reroute)
), ready AS (SELECT * FROM items WHERE job_id NOT IN (SELECT job_id FROM blocked)
), last AS (
  SELECT i.job_id, i.db_name, i.table_name, r.row_key,
    arg_max({'op': op, 'status': status, 'amount_cents': amount_cents, 'note': note}, (log_file_idx, log_pos)) AS v
  FROM ready i JOIN row_changes r ON r.shard_id = i.src AND r.db_name = i.db_name AND r.table_name = i.table_name AND (log_file_idx, log_pos) <= i.fence
  GROUP BY ALL
), held AS (
  SELECT DISTINCT i.job_id, b.db_name, b.table_name, row_key, status, amount_cents, note
  FROM ready i JOIN base_rows b ON b.shard_id = i.src AND b.db_name = i.db_name AND b.table_name = i.table_name
)
SELECT job_id, i.dst AS shard_id, db_name, table_name, row_key,
  CASE WHEN l.v IS NULL THEN h.status ELSE l.v.status END AS status,
  CASE WHEN l.v IS NULL THEN h.amount_cents ELSE l.v.amount_cents END AS amount_cents,
  CASE WHEN l.v IS NULL THEN h.note ELSE l.v.note END AS note,
  (SELECT count(*) FROM relations r JOIN compute_nodes c USING (node_id) WHERE c.node_state = 'active' AND c.db_cluster_id = i.cluster_id
   AND r.db = i.p[1] AND r.nspname = i.p[2] AND r.relname = i.p[3] AND r.relshardid = i.src) AS nodes_routed
FROM held h FULL JOIN last l USING (job_id, db_name, table_name, row_key) JOIN ready i USING (job_id, db_name, table_name)
WHERE l.v IS NULL OR l.v.op <> 'D'
