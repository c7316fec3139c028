-- Files and bytes archived per cluster, kind and upload day.
WITH f AS (SELECT DISTINCT line FROM archive_listing WHERE starts_with(line, '-')),
x AS (SELECT string_split_regex(regexp_replace(line, '\s+$', ''), ' +') AS fl FROM f),
y AS (
    SELECT fl[-1] AS path, TRY_CAST(fl[6] AS DATE) AS upload_date, TRY_CAST(fl[5] AS BIGINT) AS size,
        CASE WHEN starts_with(fl[-1], '/backup/xtrabackup/') THEN 'data'
             WHEN starts_with(fl[-1], '/backup/pgdump/') THEN 'schema'
             WHEN starts_with(fl[-1], '/backup/binlog/') THEN 'log' ELSE 'other' END AS kind
    FROM x
)
SELECT CASE WHEN kind <> 'other' THEN string_split(path, '/')[4] END AS cluster, kind, upload_date,
       count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes
FROM y GROUP BY ALL
