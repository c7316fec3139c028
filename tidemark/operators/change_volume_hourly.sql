-- Changes per shard, table, hour and operation.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
)
SELECT shard_id, db_name, table_name, date_trunc('hour', log_ts) AS hour, op, count(*)::BIGINT AS changes,
       count(DISTINCT row_key)::BIGINT AS keys, count(DISTINCT txn_id)::BIGINT AS txns,
       coalesce(sum(strlen(note)), 0)::BIGINT AS note_bytes
FROM d GROUP BY ALL
