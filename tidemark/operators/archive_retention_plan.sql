-- Archived snapshots and segments to keep for a 7-day restore window ending 2026-03-31.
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
older AS (
    SELECT shard_id, path FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY snapshot_ts DESC, path DESC) AS rn
        FROM snaps WHERE snapshot_ts < TIMESTAMP '2026-03-23 00:00:00'
    ) WHERE rn = 1
),
sk AS (
    SELECT s.path, 'data' AS kind, s.shard_id, s.snapshot_ts AS file_ts,
           s.snapshot_ts >= TIMESTAMP '2026-03-23 00:00:00' OR s.path IN (SELECT path FROM older) AS keep
    FROM snaps s
),
e AS (SELECT shard_id, min(file_ts) AS from_ts FROM sk WHERE keep GROUP BY shard_id)
SELECT * FROM sk
UNION ALL
SELECT g.path, 'log', g.shard_id, g.segment_ts, coalesce(g.segment_ts >= e.from_ts, false)
FROM segs g LEFT JOIN e USING (shard_id)
