-- Manifest of the 2026-03-10 02:00 snapshot: rows per table and each shard's last included change.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-10 02:00:00' GROUP BY shard_id
),
cut AS (
    SELECT d.* FROM d LEFT JOIN stop USING (shard_id) WHERE stop.s IS NULL OR d.k < stop.s
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM cut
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
),
lastc AS (
    SELECT shard_id, arg_max(log_file_idx, k) AS log_file_idx, arg_max(log_pos, k) AS log_pos,
           arg_max(gtid_uuid, k) AS gtid_uuid, arg_max(gtid_seq, k) AS gtid_seq
    FROM cut GROUP BY shard_id
),
counts AS (SELECT cluster, shard_id, db_name, table_name, count(*)::BIGINT AS row_count FROM applied GROUP BY ALL)
SELECT 'snap_20260310' AS snapshot_id, c.cluster, c.shard_id, c.db_name, c.table_name,
       TIMESTAMP '2026-03-10 02:00:00' AS snapshot_ts, c.row_count, l.log_file_idx, l.log_pos, l.gtid_uuid, l.gtid_seq
FROM counts c LEFT JOIN lastc l USING (shard_id)
