-- Lag, drain time and stopped samples per channel.
WITH s AS (SELECT DISTINCT ON (channel_name, sample_ts, shard_id) * FROM replica_samples)
SELECT shard_id, channel_name, count(*)::BIGINT AS samples, max(seconds_behind_master) AS max_lag,
       avg(seconds_behind_master) AS mean_lag,
       (epoch_us(min(sample_ts) FILTER (WHERE coalesce(slave_sql_running = 'Yes' AND slave_sql_running_state = 'Slave has read all relay log; waiting for more updates', false))) - epoch_us(min(sample_ts))) / 1000000.0 AS drain_s,
       count(*) FILTER (WHERE slave_sql_running IS NULL OR slave_sql_running <> 'Yes')::BIGINT AS stopped_samples
FROM s GROUP BY shard_id, channel_name
