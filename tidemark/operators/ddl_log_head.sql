-- Newest DDL entry per cluster and the next id.
SELECT cluster, id AS head_id, txn_id AS head_txn_id, id + 10 AS next_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY id DESC) AS rn FROM ddl_ops
) WHERE rn = 1
