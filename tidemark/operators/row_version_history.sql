-- Every version of every row: base as version 0, then each change in log order.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
v AS (
    SELECT shard_id, db_name, table_name, row_key,
        row_number() OVER w::INTEGER AS version, op, log_file_idx AS from_file_idx, log_pos AS from_pos, log_ts AS from_ts,
        lead(log_ts) OVER w AS to_ts,
        CASE WHEN op <> 'D' THEN status END AS status, CASE WHEN op <> 'D' THEN amount_cents END AS amount_cents,
        CASE WHEN op <> 'D' THEN note END AS note, op = 'D' AS is_deleted
    FROM d WINDOW w AS (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx, log_pos)
),
b AS (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows)
SELECT * FROM v
UNION ALL
SELECT b.shard_id, b.db_name, b.table_name, b.row_key, 0, NULL, NULL, NULL, NULL, v.from_ts, b.status, b.amount_cents, b.note, false
FROM b LEFT JOIN v ON v.shard_id = b.shard_id AND v.db_name = b.db_name AND v.table_name = b.table_name
                  AND v.row_key = b.row_key AND v.version = 1
