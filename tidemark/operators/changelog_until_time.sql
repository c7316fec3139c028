-- Each shard's log before its first change logged after T.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-15 14:02:38' GROUP BY shard_id
),
cut AS (
    SELECT d.* FROM d LEFT JOIN stop USING (shard_id) WHERE stop.s IS NULL OR d.k < stop.s
)
SELECT cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, txn_id, log_ts, op, row_key, status, amount_cents, note FROM cut
