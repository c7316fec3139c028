-- Per row written in the spell: its values from before, and how to bring them back.
WITH stops AS (
  SELECT shard_id, min((log_file_idx, log_pos)) FILTER (WHERE log_ts > TIMESTAMP '2026-03-15 09:00:00') AS a,
    min((log_file_idx, log_pos)) FILTER (WHERE log_ts > TIMESTAMP '2026-03-15 12:00:00') AS b
  FROM row_changes GROUP BY ALL
), log AS (
  SELECT shard_id, db_name, table_name, row_key, (log_file_idx, log_pos) AS place, {'op': op, 's': status, 'a': amount_cents, 'n': note} AS v,
    a IS NULL OR (log_file_idx, log_pos) < a AS before, b IS NOT NULL AND (log_file_idx, log_pos) >= b AS since
  FROM row_changes JOIN stops USING (shard_id)
), keys AS (
  SELECT shard_id, db_name, table_name, row_key, arg_max(v, place) FILTER (WHERE before) AS earlier, arg_max(v, place) AS present, bool_or(since) AS again
  FROM log GROUP BY ALL HAVING bool_or(NOT before AND NOT since)
), base AS (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows
), rows_then AS (
  SELECT k.* REPLACE (CASE WHEN earlier IS NOT NULL THEN earlier WHEN b.cluster IS NOT NULL THEN {'op': 'I', 's': b.status, 'a': b.amount_cents, 'n': b.note} END AS earlier)
  FROM keys k LEFT JOIN base b USING (shard_id, db_name, table_name, row_key)
), judged AS (
  SELECT *, coalesce(earlier.op <> 'D', false) AS was, present.op <> 'D' AS there FROM rows_then
), acted AS (
  SELECT *, CASE WHEN again THEN 'conflict' WHEN was AND NOT there THEN 'insert' WHEN there AND NOT was THEN 'delete'
    WHEN was AND there AND (earlier.s IS DISTINCT FROM present.s OR earlier.a IS DISTINCT FROM present.a OR earlier.n IS DISTINCT FROM present.n) THEN 'update' END AS action
  FROM judged
)
SELECT shard_id, db_name, table_name, row_key, action, CASE WHEN was THEN earlier.s END AS status, CASE WHEN was THEN earlier.a END AS amount_cents,
  CASE WHEN was THEN earlier.n END AS note
FROM acted WHERE action IS NOT NULL
