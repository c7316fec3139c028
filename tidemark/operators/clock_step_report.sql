-- Changes logged earlier than an earlier change of their shard.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
x AS (
    SELECT *, max(log_ts) OVER (PARTITION BY shard_id ORDER BY log_file_idx, log_pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM d
)
SELECT shard_id, log_file_idx, log_pos, log_ts, prior AS prior_max_ts, date_diff('second', log_ts, prior)::BIGINT AS step_s
FROM x WHERE log_ts < prior
