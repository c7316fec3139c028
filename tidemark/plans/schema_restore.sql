-- The latest schema dump of each cluster in the day before the restore time, with the DDL logged since.
WITH dumps AS (
  SELECT DISTINCT path, split_part(path, '/', 4) AS cluster,
    try_strptime(regexp_extract(path, '_D([0-9#]+_T[0-9#]+)_[.]tgz$', 1), '%Y#%m#%d_T%H#%M#%S') AS ts
  FROM schema_dumps
), chosen AS (
  SELECT cluster, arg_max(path, (ts, path)) AS path, max(ts) AS dump_ts FROM dumps
  WHERE ts < TIMESTAMP '2026-03-15 14:02:38' AND ts > TIMESTAMP '2026-03-14 14:02:38' GROUP BY cluster
)
SELECT c.cluster, c.path, c.dump_ts, s.db_name, s.item_no, s.objtype, s.schema_name, s.objname, s.owner, s.definition, s.ddl_id,
  (SELECT count(*) FROM ddl_ops d WHERE d.cluster = c.cluster AND d.db_name = s.db_name
   AND d.when_logged <= TIMESTAMP '2026-03-15 14:02:38' AND (s.ddl_id IS NULL OR d.id > s.ddl_id)) AS pending_ddl
FROM chosen c JOIN schema_dumps s USING (path)
