-- Branches, time range and decision of every distributed transaction.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
t AS (
    SELECT cluster, txn_id, count(DISTINCT shard_id)::BIGINT AS shards, count(*)::BIGINT AS changes,
           min(log_ts) AS first_log_ts, max(log_ts) AS last_log_ts
    FROM d WHERE txn_id IS NOT NULL GROUP BY ALL
),
c AS (
    SELECT cluster, txn_id, bool_or(next_txn_cmd = 'commit') AS hc, bool_or(next_txn_cmd = 'abort') AS ha,
           max(prepare_ts) AS prepare_ts
    FROM commit_decisions GROUP BY ALL
)
SELECT t.*, CASE WHEN c.hc AND c.ha THEN 'conflict' WHEN c.hc THEN 'commit' WHEN c.ha THEN 'abort' END AS decision, c.prepare_ts
FROM t LEFT JOIN c USING (cluster, txn_id)
