-- Granted table locks on moving tables between catch-up and rename.
WITH mv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log WHERE status = 'caught_up'
    ) WHERE rn = 1
),
pt AS (
    SELECT job_id,
        min(logged_at) FILTER (WHERE status = 'caught_up') AS cu,
        min(logged_at) FILTER (WHERE status = 'renamed') AS rn
    FROM move_job_log GROUP BY job_id
),
items AS (SELECT job_id, src_shard_id, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM mv)),
t AS (
    SELECT DISTINCT i.job_id, i.src_shard_id, i.p[1] || '_$$_' || i.p[2] AS db_name, i.p[3] AS table_name,
           pt.cu AS w_start, coalesce(pt.rn, pt.cu + INTERVAL 60 SECOND) AS w_end
    FROM items i JOIN pt USING (job_id) WHERE len(i.p) = 3
),
l AS (SELECT DISTINCT * FROM mdl_locks WHERE lock_status = 'GRANTED' AND object_type = 'TABLE')
SELECT t.job_id, l.shard_id, l.sample_ts, l.owner_thread_id, l.processlist_id, l.object_name, l.lock_type, l.lock_duration
FROM l JOIN t ON l.shard_id = t.src_shard_id AND l.object_schema = t.db_name AND l.object_name = t.table_name
WHERE l.sample_ts BETWEEN t.w_start AND t.w_end
