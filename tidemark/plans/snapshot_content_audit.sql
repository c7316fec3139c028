-- Archived rows against the first rows with every change before the snapshot's position applied.
WITH snaps AS (
  SELECT DISTINCT shard_id, s.path, regexp_extract(f.text, '^binlog[.]([0-9]+)', 1)::INT AS f, split_part(f.text, chr(9), 2)::BIGINT AS p
  FROM snapshot_rows s JOIN position_files f ON f.path = replace(s.path, '.tgz', '/xtrabackup_binlog_info')
), last AS (
  SELECT path, shard_id, db_name, table_name, row_key,
    arg_max({'op': op, 'image': {'status': status, 'amount_cents': amount_cents, 'note': note}}, (log_file_idx, log_pos)) AS v
  FROM row_changes JOIN snaps USING (shard_id) WHERE (log_file_idx, log_pos) < (f, p) GROUP BY ALL
), base AS (
  SELECT DISTINCT path, shard_id, db_name, table_name, row_key, {'status': status, 'amount_cents': amount_cents, 'note': note} AS image
  FROM base_rows JOIN snaps USING (shard_id)
), expected AS (
  SELECT path, shard_id, db_name, table_name, row_key, CASE WHEN v IS NULL THEN image ELSE v.image END AS e, 1 AS has_e
  FROM base FULL JOIN last USING (path, shard_id, db_name, table_name, row_key) WHERE v IS NULL OR v.op <> 'D'
), archived AS (
  SELECT DISTINCT path, shard_id, db_name, table_name, row_key, {'status': status, 'amount_cents': amount_cents, 'note': note} AS a, 1 AS has_a
  FROM snapshot_rows JOIN snaps USING (path, shard_id)
), counted AS (
  SELECT path, shard_id, db_name, table_name, count(has_a) AS archived_rows, count(has_e) AS expected_rows,
    count(*) FILTER (WHERE has_a IS NULL) AS missing, count(*) FILTER (WHERE has_e IS NULL) AS extra,
    count(*) FILTER (WHERE has_a = 1 AND has_e = 1 AND a IS DISTINCT FROM e) AS differing
  FROM archived FULL JOIN expected USING (path, shard_id, db_name, table_name, row_key) GROUP BY ALL
)
SELECT *, missing + extra + differing = 0 AS ok FROM counted
