-- Runs of segment numbers missing from each shard's archive.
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
segs AS (
    SELECT cluster, TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) AS shard_id,
           segment_no, file_ts AS segment_ts, path
    FROM cat WHERE kind = 'log' AND suffix(path, '.lz4') AND file_ts IS NOT NULL AND segment_no IS NOT NULL
      AND TRY_CAST(NULLIF(regexp_extract(shard_name, '^shard_([0-9]+)$', 1), '') AS INTEGER) IS NOT NULL
),
v AS (SELECT DISTINCT shard_id, segment_no FROM segs),
p AS (SELECT shard_id, segment_no, lead(segment_no) OVER (PARTITION BY shard_id ORDER BY segment_no) AS nx FROM v)
SELECT shard_id, (segment_no + 1)::INTEGER AS gap_start, (nx - 1)::INTEGER AS gap_end, (nx - segment_no - 1)::BIGINT AS missing
FROM p WHERE nx - segment_no > 1
