-- Daily change load per shard and its hottest row's share.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
pk AS (SELECT shard_id, log_ts::DATE AS day, db_name, table_name, row_key, count(*) AS n FROM d GROUP BY ALL),
a AS (
    SELECT shard_id, day, sum(n)::BIGINT AS changes, count(DISTINCT (db_name, table_name))::BIGINT AS tables,
           max(n)::BIGINT AS hottest_changes
    FROM pk GROUP BY ALL
),
t AS (SELECT shard_id, log_ts::DATE AS day, count(DISTINCT gtid_seq)::BIGINT AS txns FROM d GROUP BY ALL)
SELECT shard_id, day, changes, txns, tables, hottest_changes, hottest_changes / changes AS hot_share
FROM a JOIN t USING (shard_id, day)
