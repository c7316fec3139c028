-- Distinct changes that are local or whose transaction is committed, with the time of the decision.
WITH log AS (SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) * FROM row_changes),
commits AS (SELECT DISTINCT cluster, txn_id, prepare_ts FROM commit_decisions WHERE next_txn_cmd = 'commit')
SELECT l.cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, l.txn_id, log_ts, op, row_key, status, amount_cents, note,
  c.prepare_ts AS committed_ts
FROM log l LEFT JOIN commits c ON c.cluster = l.cluster AND c.txn_id = l.txn_id
WHERE l.txn_id IS NULL OR c.txn_id IS NOT NULL
