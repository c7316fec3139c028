-- Distributed transactions a plain per-shard cut at T splits.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-15 12:23:00' GROUP BY shard_id
),
f AS (SELECT d.*, stop.s IS NULL OR d.k < stop.s AS kept FROM d LEFT JOIN stop USING (shard_id) WHERE d.txn_id IS NOT NULL)
SELECT cluster, txn_id,
       count(DISTINCT shard_id) FILTER (WHERE kept)::BIGINT AS kept_shards,
       count(DISTINCT shard_id) FILTER (WHERE NOT kept)::BIGINT AS cut_shards,
       count(*) FILTER (WHERE kept)::BIGINT AS kept_changes,
       count(*) FILTER (WHERE NOT kept)::BIGINT AS cut_changes
FROM f GROUP BY cluster, txn_id
HAVING count(*) FILTER (WHERE kept) > 0 AND count(*) FILTER (WHERE NOT kept) > 0
