-- Resume point after each snapshot's applied GTID.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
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
uu AS (SELECT shard_id, arg_max(gtid_uuid, k) AS gtid_uuid FROM d GROUP BY shard_id),
ok AS (
    SELECT i.path, i.shard_id, u.gtid_uuid,
        coalesce(list_max(list_transform(list_filter(i.entries, lambda e: (CASE WHEN (CASE WHEN len(string_split(e, ':')) = 2 AND regexp_matches(string_split(string_split(e, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(e, ':')[2], '-')[-1] AS BIGINT) END) IS NOT NULL THEN string_split(e, ':')[1] END) = u.gtid_uuid), lambda e: CASE WHEN len(string_split(e, ':')) = 2 AND regexp_matches(string_split(string_split(e, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(e, ':')[2], '-')[-1] AS BIGINT) END)), 0)::BIGINT AS applied_seq
    FROM info i LEFT JOIN uu u USING (shard_id)
    WHERE len(list_filter(i.entries, lambda e: (CASE WHEN len(string_split(e, ':')) = 2 AND regexp_matches(string_split(string_split(e, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(e, ':')[2], '-')[-1] AS BIGINT) END) IS NULL)) = 0
),
hit AS (
    SELECT o.path, arg_min(d.log_file_idx, d.k) AS f, arg_min(d.log_pos, d.k) AS p
    FROM ok o JOIN d ON d.shard_id = o.shard_id AND d.gtid_uuid = o.gtid_uuid AND d.gtid_seq > o.applied_seq
    GROUP BY o.path
)
SELECT o.path, o.shard_id, o.gtid_uuid, o.applied_seq, h.f AS resume_file_idx, h.p AS resume_pos
FROM ok o LEFT JOIN hit h USING (path)
