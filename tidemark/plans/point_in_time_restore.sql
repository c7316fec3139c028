-- Shards with a fresh snapshot and known start, as they stood at T (base plus the log before each stop point).
WITH paths AS (
    SELECT DISTINCT string_split(regexp_replace(line, '\s+$', ''), ' ')[-1] AS path FROM archive_listing
),
named AS (
    SELECT path,
        CASE WHEN starts_with(path, '/backup/xtrabackup/') THEN 'data'
             WHEN starts_with(path, '/backup/pgdump/') THEN 'schema'
             WHEN starts_with(path, '/backup/binlog/') THEN 'log' END AS kind,
        string_split(path, '/') AS parts,
        string_split(string_split(path, '/')[-1], '_') AS toks,
        string_split(path, '/')[-1] AS name
    FROM paths WHERE suffix(path, '.tgz') OR suffix(path, '.lz4')
),
cat AS (
    SELECT path, kind,
        CASE WHEN kind IS NOT NULL THEN parts[4] END AS cluster,
        CASE WHEN kind IS NOT NULL THEN parts[5] END AS shard_name,
        CASE WHEN regexp_matches(toks[-3], '^D[0-9]{4}#[0-9]{2}#[0-9]{2}$')
              AND regexp_matches(toks[-2], '^T[0-9]{2}#[0-9]{2}#[0-9]{2}$')
             THEN try_strptime(substr(toks[-3], 2) || ' ' || substr(toks[-2], 2), '%Y#%m#%d %H#%M#%S') END AS file_ts,
        CASE WHEN kind = 'log' THEN TRY_CAST(NULLIF(regexp_extract(name, '(^|_)binlog\.([0-9]+)(_|$)', 2), '') AS INTEGER) END AS segment_no
    FROM named
),
snaps AS (
    SELECT cluster, TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) AS shard_id,
           file_ts AS snapshot_ts, path
    FROM cat WHERE kind = 'data' AND suffix(path, '.tgz') AND file_ts IS NOT NULL
      AND TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) IS NOT NULL
),
segs AS (
    SELECT cluster, TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) AS shard_id,
           segment_no, file_ts AS segment_ts, path
    FROM cat WHERE kind = 'log' AND suffix(path, '.lz4') AND file_ts IS NOT NULL AND segment_no IS NOT NULL
      AND TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) IS NOT NULL
),
info AS (
    SELECT path,
        regexp_replace(path, '/xtrabackup_binlog_info$', '') || '.tgz' AS snapshot_path,
        TRY_CAST(NULLIF(regexp_extract(path, '/shard_([0-9]+)/', 1), '') AS INTEGER) AS shard_id,
        TRY_CAST(NULLIF(regexp_extract(trim(string_split(text, chr(9))[1]), '^binlog\.([0-9]+)$', 1), '') AS INTEGER) AS file_idx,
        TRY_CAST(regexp_replace(string_split(text, chr(9))[2], '^\s+|\s+$', '', 'g') AS BIGINT) AS pos,
        list_filter(
            list_transform(
                string_split(regexp_replace(regexp_extract(text, '(?s)^[^\t]*\t[^\t]*\t(.*)$', 1), '^\s+|\s+$', '', 'g'), ','),
                lambda e: regexp_replace(e, '^\s+|\s+$', '', 'g')),
            lambda e: e <> '') AS entries
    FROM position_files WHERE suffix(path, '/xtrabackup_binlog_info')
),
shards AS (SELECT shard_id FROM snaps UNION SELECT shard_id FROM segs),
ch AS (
    SELECT * FROM (
        SELECT x.shard_id, s.path AS snapshot_path, s.snapshot_ts,
               row_number() OVER (PARTITION BY x.shard_id ORDER BY s.snapshot_ts DESC NULLS LAST, s.path DESC NULLS LAST) AS rn
        FROM shards x LEFT JOIN snaps s ON s.shard_id = x.shard_id AND s.snapshot_ts < TIMESTAMP '2026-03-15 14:02:38'
    ) WHERE rn = 1
),
plan0 AS (
    SELECT ch.shard_id, ch.snapshot_path, ch.snapshot_ts,
           date_diff('second', ch.snapshot_ts, TIMESTAMP '2026-03-15 14:02:38')::BIGINT AS age_s,
           CASE WHEN ch.snapshot_ts IS NULL THEN 'none'
                WHEN date_diff('second', ch.snapshot_ts, TIMESTAMP '2026-03-15 14:02:38') < 86400 THEN 'ok' ELSE 'stale' END AS status,
           i.file_idx AS start_file_idx, i.pos AS start_pos,
           (SELECT min(g.segment_no) FROM segs g WHERE g.shard_id = ch.shard_id AND g.segment_ts > TIMESTAMP '2026-03-15 14:02:38') AS last_segment
    FROM ch LEFT JOIN info i ON i.snapshot_path = ch.snapshot_path
),
plan AS (
    SELECT p.*,
        CASE WHEN start_file_idx IS NOT NULL AND last_segment IS NOT NULL THEN
            (SELECT count(DISTINCT g.segment_no) FROM segs g WHERE g.shard_id = p.shard_id
               AND g.segment_no BETWEEN p.start_file_idx AND p.last_segment) END::BIGINT AS segment_count
    FROM plan0 p
),
d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
stop AS (
    SELECT shard_id, min((log_file_idx::BIGINT * 10000000000 + log_pos)) AS s FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-15 14:02:38' GROUP BY shard_id
),
okp AS (SELECT shard_id FROM plan WHERE status = 'ok' AND start_file_idx IS NOT NULL AND start_pos IS NOT NULL),
cut AS (
    SELECT d.* FROM d LEFT JOIN stop USING (shard_id) WHERE stop.s IS NULL OR d.k < stop.s
),
c2 AS (SELECT * FROM cut WHERE shard_id IN (SELECT shard_id FROM okp)),
br AS (SELECT * FROM base_rows WHERE shard_id IN (SELECT shard_id FROM okp)),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM c2
    ) WHERE rn = 1
),
b AS (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM br ),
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
