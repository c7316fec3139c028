-- Each job's copy after catch-up: the listed source tables with the whole log applied.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
mv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log WHERE status = 'caught_up'
    ) WHERE rn = 1
),
items AS (SELECT job_id, src_shard_id, snapshot_binlog_file_idx, snapshot_binlog_file_offset, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM mv)),
good AS (
    SELECT DISTINCT job_id, src_shard_id AS shard_id, p[1] || '_$$_' || p[2] AS db_name, p[3] AS table_name,
           TRY_CAST(NULLIF(regexp_extract(trim(snapshot_binlog_file_idx), '^binlog\.([0-9]+)$', 1), '') AS INTEGER) AS start_file_idx,
           snapshot_binlog_file_offset AS start_pos
    FROM items i
    WHERE NOT EXISTS (SELECT 1 FROM items j WHERE j.job_id = i.job_id AND len(j.p) <> 3)
),
specs AS (SELECT * FROM good WHERE start_file_idx IS NOT NULL AND start_pos IS NOT NULL),
bj AS (SELECT s.job_id, b.* FROM (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows) b JOIN specs s USING (shard_id, db_name, table_name)),
cj AS (SELECT s.job_id, d.* FROM d JOIN specs s USING (shard_id, db_name, table_name)),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM cj
    ) WHERE rn = 1
)
SELECT job_id, shard_id, db_name, table_name, row_key,
       CASE WHEN l.op IS NULL THEN bj.status ELSE l.status END AS status,
       CASE WHEN l.op IS NULL THEN bj.amount_cents ELSE l.amount_cents END AS amount_cents,
       CASE WHEN l.op IS NULL THEN bj.note ELSE l.note END AS note
FROM bj FULL OUTER JOIN last l USING (job_id, shard_id, db_name, table_name, row_key)
WHERE l.op IS NULL OR l.op <> 'D'
