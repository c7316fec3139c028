-- Valid change rows, one per position.
SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, txn_id, log_ts, op, row_key, status, amount_cents, note
FROM row_changes
WHERE cluster IS NOT NULL AND shard_id IS NOT NULL AND db_name IS NOT NULL AND table_name IS NOT NULL
  AND log_file_idx IS NOT NULL AND log_pos IS NOT NULL AND gtid_uuid IS NOT NULL AND gtid_seq IS NOT NULL
  AND log_ts IS NOT NULL AND op IN ('I', 'U', 'D') AND row_key IS NOT NULL AND contains(db_name, '_$$_')
