-- Updates and deletes of keys absent at that point of the log.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
x AS (SELECT *, lag(op) OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx, log_pos) AS prev FROM d),
b AS (SELECT DISTINCT shard_id, db_name, table_name, row_key, true AS in_base FROM base_rows)
SELECT x.shard_id, x.log_file_idx, x.log_pos, x.db_name, x.table_name, x.row_key, x.op, x.log_ts
FROM x LEFT JOIN b USING (shard_id, db_name, table_name, row_key)
WHERE x.op IN ('U', 'D')
  AND NOT (CASE WHEN x.prev IS NOT NULL THEN x.prev IN ('I', 'U') ELSE coalesce(b.in_base, false) END)
