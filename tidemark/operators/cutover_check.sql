-- Per fenced table: changes pending up to the fence, and changes past it that the move still had to carry.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
mv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) AS rn FROM move_job_log WHERE status = 'renamed'
    ) WHERE rn = 1
),
pt AS (
    SELECT job_id,
        min(logged_at) FILTER (WHERE status = 'caught_up') AS cu,
        min(logged_at) FILTER (WHERE status = 'renamed') AS rn,
        min(logged_at) FILTER (WHERE status = 'rerouted') AS rr
    FROM move_job_log GROUP BY job_id
),
items AS (SELECT job_id, src_shard_id, i AS item_no, string_split(table_list, ',')[i] AS item,
           string_split(string_split(table_list, ',')[i], '.') AS p
    FROM (SELECT *, generate_subscripts(string_split(table_list, ','), 1) AS i FROM mv)),
t AS (
    SELECT DISTINCT job_id, src_shard_id, p[1] || '_$$_' || p[2] AS db_name, p[3] AS table_name FROM items WHERE len(p) = 3
),
marks AS (
    SELECT m.job_id, max(d.k) FILTER (WHERE d.log_ts <= pt.cu) AS applied, max(d.k) FILTER (WHERE d.log_ts <= pt.rn) AS fence,
        max(d.k) FILTER (WHERE pt.rr IS NULL OR d.log_ts <= pt.rr) AS reroute
    FROM mv m JOIN pt USING (job_id) JOIN d ON d.shard_id = m.src_shard_id GROUP BY m.job_id
)
SELECT t.job_id, t.db_name, t.table_name,
       count(d.k) FILTER (WHERE (mk.applied IS NULL OR d.k > mk.applied) AND d.k <= mk.fence)::BIGINT AS pending,
       count(d.k) FILTER (WHERE (mk.fence IS NULL OR d.k > mk.fence) AND d.k <= mk.reroute)::BIGINT AS past_fence,
       count(d.k) FILTER (WHERE (mk.applied IS NULL OR d.k > mk.applied) AND d.k <= mk.fence) = 0
         AND count(d.k) FILTER (WHERE (mk.fence IS NULL OR d.k > mk.fence) AND d.k <= mk.reroute) = 0 AS ready
FROM t LEFT JOIN marks mk USING (job_id)
LEFT JOIN d ON d.shard_id = t.src_shard_id AND d.db_name = t.db_name AND d.table_name = t.table_name
GROUP BY t.job_id, t.db_name, t.table_name
