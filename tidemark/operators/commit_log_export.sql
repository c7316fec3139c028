-- The cut commit log as node;txn;cmd;ts lines per cluster.
WITH cutcl AS (
    SELECT DISTINCT comp_node_id, txn_id, next_txn_cmd, prepare_ts, cluster FROM commit_decisions
    WHERE prepare_ts <= TIMESTAMP '2026-03-15 12:23:00' AND comp_node_id IS NOT NULL AND txn_id IS NOT NULL
      AND next_txn_cmd IS NOT NULL AND cluster IS NOT NULL
)
SELECT DISTINCT cluster,
       comp_node_id || ';' || CAST(txn_id AS VARCHAR) || ';' || next_txn_cmd || ';' || strftime(prepare_ts, '%Y-%m-%d %H:%M:%S.%f') AS line
FROM cutcl
