-- All shards at T with distributed transactions wholly in or out.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-15 12:23:00' GROUP BY shard_id
),
cut AS (
    SELECT d.* FROM d LEFT JOIN stop USING (shard_id) WHERE stop.s IS NULL OR d.k < stop.s
),
committed AS (
    SELECT DISTINCT cluster, txn_id FROM commit_decisions
    WHERE next_txn_cmd = 'commit' AND prepare_ts <= TIMESTAMP '2026-03-15 12:23:00'
),
counted AS (
    SELECT * FROM cut WHERE txn_id IS NULL
    UNION ALL
    SELECT d.* FROM d WHERE d.txn_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM committed c WHERE c.cluster = d.cluster AND c.txn_id = d.txn_id)
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM counted
    ) WHERE rn = 1
),
b AS (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows ),
applied AS (
    SELECT CASE WHEN l.op IS NULL THEN b.cluster ELSE l.cluster END AS cluster,
           shard_id, db_name, table_name, row_key,
           CASE WHEN l.op IS NULL THEN b.status ELSE l.status END AS status,
           CASE WHEN l.op IS NULL THEN b.amount_cents ELSE l.amount_cents END AS amount_cents,
           CASE WHEN l.op IS NULL THEN b.note ELSE l.note END AS note
    FROM b FULL OUTER JOIN last l USING (shard_id, db_name, table_name, row_key)
    WHERE l.op IS NULL OR l.op <> 'D'
)
SELECT cluster, shard_id, db_name, table_name, row_key, status, amount_cents, note FROM applied
