-- Transactions with a branch logged by T but no decision by T.
WITH t AS (
    SELECT cluster, txn_id, count(DISTINCT shard_id)::BIGINT AS shards, min(log_ts) AS first_log_ts
    FROM row_changes WHERE txn_id IS NOT NULL GROUP BY ALL
    HAVING bool_or(log_ts <= TIMESTAMP '2026-03-15 12:23:00')
),
u AS (
    SELECT * FROM t WHERE NOT EXISTS (
        SELECT 1 FROM commit_decisions c WHERE c.cluster = t.cluster AND c.txn_id = t.txn_id AND c.prepare_ts <= TIMESTAMP '2026-03-15 12:23:00')
),
later AS (
    SELECT * FROM (
        SELECT cluster, txn_id, next_txn_cmd, prepare_ts,
               row_number() OVER (PARTITION BY cluster, txn_id ORDER BY prepare_ts, CASE WHEN next_txn_cmd = 'abort' THEN 0 ELSE 1 END) AS rn
        FROM commit_decisions WHERE prepare_ts > TIMESTAMP '2026-03-15 12:23:00'
    ) WHERE rn = 1
)
SELECT u.cluster, u.txn_id, u.shards, u.first_log_ts, l.next_txn_cmd AS later_decision, l.prepare_ts AS later_prepare_ts
FROM u LEFT JOIN later l USING (cluster, txn_id)
