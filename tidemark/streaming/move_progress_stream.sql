-- Per move: the last transaction of its source log before the first gap since the dump, and whether the write fence lies before it.
WITH jobs AS (
    SELECT job_id, arg_max(src_shard_id, seq) AS shard_id, min(logged_at) FILTER (WHERE status = 'renamed') AS renamed_at
    FROM move_job_log GROUP BY job_id
),
dumps AS (
    SELECT job_id, shard_id, renamed_at, try_cast(regexp_extract(text, '^.*:1-([0-9]+)', 1, 's') AS BIGINT) AS dump_seq
    FROM jobs LEFT JOIN position_files ON path = '/data/dumps/job_' || job_id || '/metadata'
),
seqs AS (SELECT DISTINCT shard_id, gtid_seq FROM row_changes),
ends AS (SELECT shard_id, gtid_seq FROM seqs s WHERE NOT EXISTS (FROM seqs n WHERE n.shard_id = s.shard_id AND n.gtid_seq = s.gtid_seq + 1)),
applied AS (
    SELECT d.*, CASE WHEN EXISTS (FROM seqs s WHERE s.shard_id = d.shard_id AND s.gtid_seq = d.dump_seq + 1)
        THEN (SELECT min(e.gtid_seq) FROM ends e WHERE e.shard_id = d.shard_id AND e.gtid_seq > d.dump_seq) ELSE d.dump_seq END AS applied_seq
    FROM dumps d
),
fences AS (
    SELECT job_id, arg_max(gtid_seq, (log_file_idx, log_pos)) AS fence_seq
    FROM jobs JOIN row_changes USING (shard_id) WHERE log_ts <= renamed_at GROUP BY job_id
),
places AS (
    SELECT job_id, max((log_file_idx, log_pos)) AS p FROM applied a JOIN row_changes c ON c.shard_id = a.shard_id AND c.gtid_seq = a.applied_seq GROUP BY job_id
)
SELECT job_id, dump_seq, applied_seq, p[1] AS applied_file_idx, p[2] AS applied_pos, fence_seq, coalesce(applied_seq >= fence_seq, false) AS safe
FROM applied LEFT JOIN fences USING (job_id) LEFT JOIN places USING (job_id)
