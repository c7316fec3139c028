-- Archived snapshots before the restore time, the log after each one's position, last change per key.
WITH snaps AS (
  SELECT DISTINCT shard_id, path,
    try_strptime(regexp_extract(path, '_D([0-9#]+_T[0-9#]+)_[.]tgz$', 1), '%Y#%m#%d_T%H#%M#%S') AS ts
  FROM snapshot_rows
), chosen AS (
  SELECT shard_id, arg_max(path, (ts, path)) AS path, max(ts) AS ts FROM snaps
  WHERE ts < TIMESTAMP '2026-03-08 01:30:00' GROUP BY shard_id
), starts AS (
  SELECT c.shard_id, c.path, regexp_extract(f.text, '^binlog[.]([0-9]+)', 1)::INT AS f, split_part(f.text, chr(9), 2)::BIGINT AS p
  FROM chosen c JOIN position_files f ON f.path = replace(c.path, '.tgz', '/xtrabackup_binlog_info')
  WHERE c.ts > TIMESTAMP '2026-03-07 01:30:00'
), later AS (
  SELECT r.* FROM row_changes r JOIN starts s USING (shard_id) WHERE (r.log_file_idx, r.log_pos) >= (s.f, s.p)
), stops AS (
  SELECT shard_id, min((log_file_idx, log_pos)) AS stop FROM later WHERE log_ts > TIMESTAMP '2026-03-08 01:30:00' GROUP BY shard_id
), last AS (
  SELECT shard_id, db_name, table_name, row_key,
    arg_max({'cluster': cluster, 'op': op, 'status': status, 'amount_cents': amount_cents, 'note': note}, (log_file_idx, log_pos)) AS v
  FROM later LEFT JOIN stops USING (shard_id) WHERE stop IS NULL OR (log_file_idx, log_pos) < stop GROUP BY ALL
), held AS (
  SELECT DISTINCT r.* FROM snapshot_rows r JOIN starts s USING (shard_id, path)
)
SELECT coalesce(l.v.cluster, h.cluster) AS cluster, shard_id, db_name, table_name, row_key,
  CASE WHEN l.v IS NULL THEN h.status ELSE l.v.status END AS status,
  CASE WHEN l.v IS NULL THEN h.amount_cents ELSE l.v.amount_cents END AS amount_cents,
  CASE WHEN l.v IS NULL THEN h.note ELSE l.v.note END AS note, s.path AS snapshot_path
FROM held h FULL JOIN last l USING (shard_id, db_name, table_name, row_key) JOIN starts s USING (shard_id)
WHERE l.v IS NULL OR l.v.op <> 'D'
