-- Archived snapshots with later committed changes applied, and branches undone that they hold but that are not committed.
WITH snaps AS (
  SELECT DISTINCT shard_id, path,
    try_strptime(regexp_extract(path, '_D([0-9#]+_T[0-9#]+)_[.]tgz$', 1), '%Y#%m#%d_T%H#%M#%S') AS ts
  FROM snapshot_rows
), chosen AS (
  SELECT shard_id, arg_max(path, (ts, path)) AS path, max(ts) AS ts FROM snaps
  WHERE ts < TIMESTAMP '2026-03-08 12:23:00' GROUP BY shard_id
), starts AS (
  SELECT c.shard_id, c.path, regexp_extract(f.text, '^binlog[.]([0-9]+)', 1)::INT AS f, split_part(f.text, chr(9), 2)::BIGINT AS p
  FROM chosen c JOIN position_files f ON f.path = replace(c.path, '.tgz', '/xtrabackup_binlog_info')
  WHERE c.ts > TIMESTAMP '2026-03-07 12:23:00'
), stops AS (
  SELECT shard_id, min((log_file_idx, log_pos)) AS stop FROM row_changes WHERE log_ts > TIMESTAMP '2026-03-08 12:23:00' GROUP BY shard_id
), log AS (
  SELECT r.*, (r.log_file_idx, r.log_pos) AS place, (r.log_file_idx, r.log_pos) < (s.f, s.p) AS held,
    CASE WHEN r.txn_id IS NULL THEN stop IS NULL OR (r.log_file_idx, r.log_pos) < stop
    ELSE EXISTS (FROM commit_decisions c WHERE c.cluster = r.cluster AND c.txn_id = r.txn_id AND next_txn_cmd = 'commit'
      AND prepare_ts <= TIMESTAMP '2026-03-08 12:23:00') END AS counts,
    {'cluster': r.cluster, 'op': op, 'status': status, 'amount_cents': amount_cents, 'note': note} AS v
  FROM row_changes r JOIN starts s USING (shard_id) LEFT JOIN stops USING (shard_id)
), last AS (
  SELECT shard_id, db_name, table_name, row_key, arg_max(v, place) FILTER (WHERE counts AND NOT held) AS later,
    arg_max(v, place) FILTER (WHERE counts AND held) AS earlier, coalesce(NOT arg_max(counts, place) FILTER (WHERE held), false) AS undone
  FROM log GROUP BY ALL
), held AS (
  SELECT DISTINCT r.* FROM snapshot_rows r JOIN starts s USING (shard_id, path)
), both_sides AS (
  SELECT shard_id, db_name, table_name, row_key, later, earlier, coalesce(undone, false) AS undone,
    CASE WHEN h.path IS NOT NULL THEN {'cluster': h.cluster, 'op': 'I', 'status': h.status, 'amount_cents': h.amount_cents, 'note': h.note} END AS kept
  FROM held h FULL JOIN last USING (shard_id, db_name, table_name, row_key)
), valued AS (
  SELECT shard_id, db_name, table_name, row_key, CASE WHEN later IS NOT NULL THEN later WHEN NOT undone THEN kept WHEN earlier IS NOT NULL THEN earlier
    WHEN b.cluster IS NOT NULL THEN {'cluster': b.cluster, 'op': 'I', 'status': b.status, 'amount_cents': b.amount_cents, 'note': b.note} END AS v
  FROM both_sides LEFT JOIN (SELECT DISTINCT * FROM base_rows) b USING (shard_id, db_name, table_name, row_key)
)
SELECT v.cluster AS cluster, shard_id, db_name, table_name, row_key, v.status AS status, v.amount_cents AS amount_cents, v.note AS note
FROM valued WHERE v.op <> 'D'
