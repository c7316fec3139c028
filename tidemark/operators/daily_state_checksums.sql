-- Row counts and sums per shard and table at the end of each day, each day's state rebuilt in full.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
days AS (SELECT t.d::DATE AS day, t.d + INTERVAL '23 hours 59 minutes 59 seconds' AS e
         FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) t(d)),
stop AS (SELECT days.day, d.shard_id, min(d.k) AS s FROM days, d WHERE d.log_ts > days.e GROUP BY days.day, d.shard_id),
cut AS (
    SELECT days.day, d.* FROM days CROSS JOIN d LEFT JOIN stop ON stop.day = days.day AND stop.shard_id = d.shard_id
    WHERE stop.s IS NULL OR d.k < stop.s
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY day, shard_id, db_name, table_name, row_key ORDER BY log_file_idx DESC, log_pos DESC) AS rn FROM cut
    ) WHERE rn = 1
),
b AS (SELECT days.day, x.* FROM days CROSS JOIN (SELECT DISTINCT ON (shard_id, db_name, table_name, row_key) * FROM base_rows) x),
st AS (
    SELECT day, shard_id, db_name, table_name, row_key,
           CASE WHEN l.op IS NULL THEN b.status ELSE l.status END AS status,
           CASE WHEN l.op IS NULL THEN b.amount_cents ELSE l.amount_cents END AS amount_cents
    FROM b FULL OUTER JOIN last l USING (day, shard_id, db_name, table_name, row_key)
    WHERE l.op IS NULL OR l.op <> 'D'
)
SELECT day, shard_id, db_name, table_name, count(*)::BIGINT AS row_count, sum(amount_cents)::BIGINT AS amount_sum,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_status
FROM st GROUP BY ALL
