-- Each key's last change in log order and its number of distinct changes.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn,
           count(*) OVER (PARTITION BY shard_id, db_name, table_name, row_key) AS changes
    FROM d
)
SELECT cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, txn_id, log_ts, op, row_key, status, amount_cents, note, changes::BIGINT AS changes FROM r WHERE rn = 1
