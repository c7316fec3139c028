-- Distinct changes per cluster, table and operation, with the latest log time.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
)
SELECT cluster, db_name, table_name, op, count(*)::BIGINT AS changes, max(log_ts) AS last_log_ts FROM d GROUP BY ALL
