-- Snapshots per shard and day, and seconds without a fresh snapshot (checked second by second).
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
sn AS (SELECT DISTINCT shard_id, snapshot_ts, path FROM snaps),
days AS (
    SELECT s.shard_id, t.d::DATE AS day
    FROM (SELECT DISTINCT shard_id FROM sn) s, range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) t(d)
),
per_day AS (
    SELECT shard_id, snapshot_ts::DATE AS day, count(DISTINCT path) AS snapshots, min(snapshot_ts) AS first_ts
    FROM sn GROUP BY ALL
),
secs AS (
    SELECT s.shard_id, t.ts
    FROM (SELECT DISTINCT shard_id FROM sn) s, range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-31', INTERVAL 1 SECOND) t(ts)
),
lastsnap AS (SELECT DISTINCT shard_id, snapshot_ts FROM sn),
cov AS (
    SELECT x.shard_id, x.ts::DATE AS day,
           count(*) FILTER (WHERE l.snapshot_ts IS NULL OR date_diff('second', l.snapshot_ts, x.ts) >= 86400) AS uncovered
    FROM secs x ASOF LEFT JOIN lastsnap l ON x.shard_id = l.shard_id AND x.ts >= l.snapshot_ts
    GROUP BY ALL
)
SELECT d.shard_id, d.day, coalesce(n.snapshots, 0)::BIGINT AS snapshots, n.first_ts, c.uncovered::BIGINT AS uncovered_s
FROM days d LEFT JOIN per_day n USING (shard_id, day) LEFT JOIN cov c USING (shard_id, day)
