-- The twenty most-changed rows of each table.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
c AS (SELECT db_name, table_name, shard_id, row_key, count(*)::BIGINT AS changes FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY db_name, table_name ORDER BY changes DESC, shard_id, row_key) AS rank FROM c)
SELECT db_name, table_name, rank::INTEGER AS rank, shard_id, row_key, changes FROM r WHERE rank <= 20
