-- Per channel: drained at the latest sample, first drained time, samples.
WITH s AS (SELECT DISTINCT ON (channel_name, sample_ts, shard_id) * FROM replica_samples)
SELECT shard_id, channel_name, arg_max(coalesce(slave_sql_running = 'Yes' AND slave_sql_running_state = 'Slave has read all relay log; waiting for more updates', false), sample_ts) AS caught_up,
       min(sample_ts) FILTER (WHERE coalesce(slave_sql_running = 'Yes' AND slave_sql_running_state = 'Slave has read all relay log; waiting for more updates', false)) AS first_caught_up_ts,
       count(*)::BIGINT AS samples, max(sample_ts) AS last_sample_ts
FROM s GROUP BY shard_id, channel_name
