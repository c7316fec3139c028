-- One row per GTID-set entry of each snapshot's binlog_info.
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
ex AS (
    SELECT path, len(entries) AS n, i, entries[i] AS entry
    FROM (SELECT *, generate_subscripts(entries, 1) AS i FROM info)
)
SELECT path, i::INTEGER AS entry_no, entry, CASE WHEN (CASE WHEN len(string_split(entry, ':')) = 2 AND regexp_matches(string_split(string_split(entry, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(entry, ':')[2], '-')[-1] AS BIGINT) END) IS NOT NULL THEN string_split(entry, ':')[1] END AS gtid_uuid, CASE WHEN len(string_split(entry, ':')) = 2 AND regexp_matches(string_split(string_split(entry, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(entry, ':')[2], '-')[-1] AS BIGINT) END AS upper_seq,
       i = n AS is_last, (CASE WHEN len(string_split(entry, ':')) = 2 AND regexp_matches(string_split(string_split(entry, ':')[2], '-')[-1], '^[0-9]+$') THEN TRY_CAST(string_split(string_split(entry, ':')[2], '-')[-1] AS BIGINT) END) IS NOT NULL AS valid
FROM ex
UNION ALL
SELECT path, 1, NULL, NULL, NULL, true, false FROM info WHERE len(entries) = 0
