-- Per segment: changes, position, time and GTID ranges.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
)
SELECT shard_id, log_file_idx, count(*)::BIGINT AS changes, min(log_pos) AS first_pos, max(log_pos) AS last_pos,
       min(log_ts) AS min_log_ts, max(log_ts) AS max_log_ts, min(gtid_seq) AS first_gtid_seq, max(gtid_seq) AS last_gtid_seq,
       count(DISTINCT gtid_seq)::BIGINT AS txns
FROM d GROUP BY shard_id, log_file_idx
