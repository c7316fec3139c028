-- Runs of GTID numbers missing per shard and uuid.
WITH v AS (SELECT DISTINCT shard_id, gtid_uuid, gtid_seq FROM row_changes WHERE gtid_seq IS NOT NULL),
p AS (SELECT *, lead(gtid_seq) OVER (PARTITION BY shard_id, gtid_uuid ORDER BY gtid_seq) AS nx FROM v)
SELECT shard_id, gtid_uuid, gtid_seq + 1 AS gap_start, nx - 1 AS gap_end, (nx - gtid_seq - 1)::BIGINT AS missing
FROM p WHERE nx - gtid_seq > 1
