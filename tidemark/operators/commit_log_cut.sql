-- Commit decisions prepared at or before the cut time.
WITH cutcl AS (
    SELECT DISTINCT comp_node_id, txn_id, next_txn_cmd, prepare_ts, cluster FROM commit_decisions
    WHERE prepare_ts <= TIMESTAMP '2026-03-15 12:23:00' AND comp_node_id IS NOT NULL AND txn_id IS NOT NULL
      AND next_txn_cmd IS NOT NULL AND cluster IS NOT NULL
)
SELECT * FROM cutcl
