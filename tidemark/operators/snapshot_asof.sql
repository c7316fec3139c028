-- Latest snapshot strictly before each request time, with freshness status.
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
req AS (
    SELECT DISTINCT s.shard_id, t.restore_ts
    FROM snaps s, (VALUES (TIMESTAMP '2026-03-15 14:02:38'), (TIMESTAMP '2026-03-16 01:59:59'),
                          (TIMESTAMP '2026-03-16 02:00:00'), (TIMESTAMP '2026-03-20 14:00:00')) t(restore_ts)
),
m AS (
    SELECT r.shard_id, r.restore_ts, s.snapshot_ts, s.path,
           row_number() OVER (PARTITION BY r.shard_id, r.restore_ts ORDER BY s.snapshot_ts DESC NULLS LAST, s.path DESC NULLS LAST) AS rn
    FROM req r LEFT JOIN snaps s ON s.shard_id = r.shard_id AND s.snapshot_ts < r.restore_ts
)
SELECT shard_id, restore_ts, path AS snapshot_path, snapshot_ts,
       date_diff('second', snapshot_ts, restore_ts)::BIGINT AS age_s,
       CASE WHEN snapshot_ts IS NULL THEN 'none'
            WHEN date_diff('second', snapshot_ts, restore_ts) < 86400 THEN 'ok' ELSE 'stale' END AS status
FROM m WHERE rn = 1
