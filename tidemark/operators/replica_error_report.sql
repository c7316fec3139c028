-- Applier errors per channel and error.
WITH s AS (SELECT DISTINCT ON (channel_name, sample_ts, shard_id) * FROM replica_samples)
SELECT shard_id, channel_name, last_sql_errno, last_sql_error, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
       count(*)::BIGINT AS samples
FROM s WHERE last_sql_errno <> 0 GROUP BY ALL
