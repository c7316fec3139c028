-- Changes at or after the position of each shard's last 2026-03-15 snapshot.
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
named AS (
    SELECT *, string_split(string_split(snapshot_path, '/')[-1], '_') AS toks FROM info
),
starts AS (
    SELECT shard_id, file_idx, pos FROM (
        SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY toks[-2] DESC, path DESC) AS rn
        FROM named WHERE toks[-3] = 'D2026#03#15'
    ) WHERE rn = 1
)
SELECT d.cluster, d.shard_id, d.db_name, d.table_name, d.log_file_idx, d.log_pos, d.gtid_uuid, d.gtid_seq, d.txn_id, d.log_ts, d.op, d.row_key, d.status, d.amount_cents, d.note
FROM d JOIN starts s USING (shard_id)
WHERE d.log_file_idx > s.file_idx OR (d.log_file_idx = s.file_idx AND d.log_pos >= s.pos)
