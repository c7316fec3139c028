-- A cluster's tables restored with whole transactions under new shard ids, next to the routes that lead there.
WITH log AS (
  SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) * FROM row_changes WHERE cluster = 'cluster_east'
), stops AS (
  SELECT shard_id, min((log_file_idx, log_pos)) AS stop FROM log WHERE log_ts > TIMESTAMP '2026-03-15 12:23:00' GROUP BY shard_id
), counted AS (
  SELECT l.* FROM log l LEFT JOIN stops USING (shard_id)
  WHERE (txn_id IS NULL AND (stop IS NULL OR (log_file_idx, log_pos) < stop)) OR txn_id IN (
    SELECT txn_id FROM commit_decisions WHERE cluster = 'cluster_east' AND next_txn_cmd = 'commit' AND prepare_ts <= TIMESTAMP '2026-03-15 12:23:00')
), last AS (
  SELECT shard_id, db_name, table_name, row_key, arg_max({'op': op, 'amount': amount_cents}, (log_file_idx, log_pos)) AS v FROM counted GROUP BY ALL
), base AS (
  SELECT DISTINCT shard_id, db_name, table_name, row_key, amount_cents FROM base_rows WHERE cluster = 'cluster_east'
), restored AS (
  SELECT shard_id, db_name, table_name, CASE WHEN v IS NULL THEN amount_cents ELSE v.amount END AS amount
  FROM base FULL JOIN last USING (shard_id, db_name, table_name, row_key) WHERE v IS NULL OR v.op <> 'D'
), tables AS (
  SELECT shard_id, db_name, table_name, count(*) AS row_count, sum(amount)::BIGINT AS amount_sum FROM restored GROUP BY ALL
), routes AS (
  SELECT DISTINCT coalesce(relshardid, s.shard_id) AS shard_id, db || '_$$_' || nspname AS db_name, relname AS table_name
  FROM relations LEFT JOIN (SELECT DISTINCT shard_id FROM base) s ON relshardid IS NULL
  WHERE node_id = (SELECT min(node_id) FROM compute_nodes WHERE cluster_name = 'cluster_east' AND node_state = 'active')
)
SELECT (shard_id + 100000)::INT AS shard_id, db_name, table_name, coalesce(row_count, 0) AS row_count, amount_sum, r.shard_id IS NOT NULL AS routed
FROM tables t FULL JOIN routes r USING (shard_id, db_name, table_name)
