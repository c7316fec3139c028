-- Base rows with the whole log applied.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM d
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
