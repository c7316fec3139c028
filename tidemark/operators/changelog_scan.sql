-- Distinct changes numbered per shard in numeric log order.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
)
SELECT cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, txn_id, log_ts, op, row_key, status, amount_cents, note, row_number() OVER (PARTITION BY shard_id ORDER BY log_file_idx, log_pos)::BIGINT AS log_seq FROM d
