-- Snapshot positions and GTID sets checked against the log.
WITH info AS (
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
uu AS (SELECT shard_id, arg_max(gtid_uuid, (log_file_idx::BIGINT * 10000000000 + log_pos)) AS gtid_uuid FROM row_changes GROUP BY shard_id),
x AS (
    SELECT i.path, i.shard_id, i.file_idx, i.pos,
        CASE WHEN len(i.entries) > 0 THEN CASE WHEN (CASE WHEN len(string_split(i.entries[-1], ':')) = 2 AND regexp_matches(string_split(string_split(i.entries[-1], ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(i.entries[-1], ':')[2], '-')[-1] AS BIGINT) END) IS NOT NULL THEN string_split(i.entries[-1], ':')[1] END END AS info_uuid,
        CASE WHEN len(i.entries) > 0 THEN CASE WHEN len(string_split(i.entries[-1], ':')) = 2 AND regexp_matches(string_split(string_split(i.entries[-1], ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(i.entries[-1], ':')[2], '-')[-1] AS BIGINT) END END AS info_seq,
        coalesce((SELECT max(c.gtid_seq) FROM row_changes c WHERE c.shard_id = i.shard_id
                  AND (c.log_file_idx < i.file_idx OR (c.log_file_idx = i.file_idx AND c.log_pos < i.pos))), 0)::BIGINT AS expected_seq
    FROM info i
)
SELECT x.path, x.shard_id, x.file_idx, x.pos, x.info_uuid, x.info_seq, x.expected_seq,
       coalesce(x.info_seq = x.expected_seq AND x.info_uuid = u.gtid_uuid, false) AS ok
FROM x LEFT JOIN uu u USING (shard_id)
