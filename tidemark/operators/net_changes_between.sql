-- Rows that differ between the states at 2026-03-10 and 2026-03-20.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
b AS (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows),
s1_stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-10 00:00:00' GROUP BY shard_id
),
s1_cut AS (SELECT d.* FROM d LEFT JOIN s1_stop USING (shard_id) WHERE s1_stop.s IS NULL OR d.k < s1_stop.s),
s1_last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM s1_cut)
    WHERE rn = 1
),
s1 AS (
    SELECT shard_id, db_name, table_name, row_key,
           CASE WHEN l.op IS NULL THEN b.status ELSE l.status END AS status,
           CASE WHEN l.op IS NULL THEN b.amount_cents ELSE l.amount_cents END AS amount_cents,
           CASE WHEN l.op IS NULL THEN b.note ELSE l.note END AS note
    FROM b FULL OUTER JOIN s1_last l USING (shard_id, db_name, table_name, row_key)
    WHERE l.op IS NULL OR l.op <> 'D'
),
s2_stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-20 00:00:00' GROUP BY shard_id
),
s2_cut AS (SELECT d.* FROM d LEFT JOIN s2_stop USING (shard_id) WHERE s2_stop.s IS NULL OR d.k < s2_stop.s),
s2_last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM s2_cut)
    WHERE rn = 1
),
s2 AS (
    SELECT shard_id, db_name, table_name, row_key,
           CASE WHEN l.op IS NULL THEN b.status ELSE l.status END AS status,
           CASE WHEN l.op IS NULL THEN b.amount_cents ELSE l.amount_cents END AS amount_cents,
           CASE WHEN l.op IS NULL THEN b.note ELSE l.note END AS note
    FROM b FULL OUTER JOIN s2_last l USING (shard_id, db_name, table_name, row_key)
    WHERE l.op IS NULL OR l.op <> 'D'
)
SELECT shard_id, db_name, table_name, row_key,
    CASE WHEN o.row_key IS NULL THEN 'inserted' WHEN n.row_key IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    o.status AS old_status, n.status AS new_status, o.amount_cents AS old_amount_cents, n.amount_cents AS new_amount_cents,
    o.note AS old_note, n.note AS new_note
FROM s1 o FULL OUTER JOIN s2 n USING (shard_id, db_name, table_name, row_key)
WHERE o.row_key IS NULL OR n.row_key IS NULL
   OR o.status IS DISTINCT FROM n.status OR o.amount_cents IS DISTINCT FROM n.amount_cents OR o.note IS DISTINCT FROM n.note
