-- Current state and catch-up start of every move job.
WITH d AS (SELECT DISTINCT * FROM move_job_log),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM d) WHERE rn = 1),
st AS (
    SELECT * FROM (
        SELECT job_id, snapshot_binlog_file_idx, snapshot_binlog_file_offset,
               row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn
        FROM d WHERE snapshot_binlog_file_idx IS NOT NULL AND snapshot_binlog_file_offset IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.job_id, c.status, c.seq AS last_seq, c.cluster_id, c.src_shard_id, c.dst_shard_id, c.table_list,
       c.logged_at AS updated_at, s.snapshot_binlog_file_idx AS start_file, s.snapshot_binlog_file_offset AS start_offset
FROM cur c LEFT JOIN st s USING (job_id)
